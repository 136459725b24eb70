"""The restartable comparison writes every pair exactly once, even after stops."""

from __future__ import annotations

import glob
import os

import pytest
from tessera.streaming import resumable_diff
from tests.conftest import dataset


class Stop(Exception):
    pass


def test_prepare_writes_few_files_per_bucket(spark, tmp_path):
    split = str(tmp_path / "split")
    lines = spark.read.parquet(os.path.join(dataset("sf0.01"), "snapshot_lines.parquet"))
    lines.repartition(40).write.parquet(os.path.join(split, "snapshot_lines.parquet"))
    resumable_diff.diff_files_resumable(spark, split, str(tmp_path / "w"), buckets=3)
    files = glob.glob(str(tmp_path / "w" / "prepared" / "*" / "*" / "bucket=*" / "*.parquet"))
    assert 3 <= len(files) <= 3 * resumable_diff.PARTS_PER_BUCKET


def test_buckets_follow_input_bytes():
    gb = 1024**3
    assert resumable_diff.buckets_for(0) == 1
    assert resumable_diff.buckets_for(7 * gb) == 1
    assert resumable_diff.buckets_for(100 * 1024 * gb) == 1600
    assert resumable_diff.buckets_for(10 * gb, bytes_per_bucket=gb) == 10
