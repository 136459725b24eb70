"""Snapshot parsing, alignment and comparison: SQL agreement and the pairing rules."""

from __future__ import annotations

import glob
import os

import pytest

from tessera.operators.diff import align, compare


def test_hot_key_pairs_across_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        rows = [("old", i, "S", "K", f"{i % 7}") for i in range(3000)] + [("new", i, "S", "K", f"{i % 5}") for i in range(2000)]
        df = spark.createDataFrame(rows, "snapshot string, line_no long, ShopCode string, Barcode string, Description string")
        pairs = align(df, ["ShopCode", "Barcode"], ["Description", "line_no"], ["line_no", "Description"])
        occ = sorted(r.occurrence for r in pairs.collect())
        assert occ == list(range(1, 3001))
        report = compare(pairs, ["ShopCode", "Barcode"], ["Description"])
        assert report.where("__new_missing").count() == 1000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
