"""Balanced positional numbering equals row_number() over the same groups and order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.positions import number_within


def _rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(6000):
        r = rng.random()
        if r < 0.4:
            g = ("hot", 1)  # one group with 40% of the rows, spread over many partitions
        elif r < 0.45:
            g = (None, 1)  # null group values form their own group
        elif r < 0.5:
            g = ("hot", None)
        else:
            g = (f"g{rng.randrange(200)}", rng.randrange(3))
        rows.append((*g, rng.randrange(50), i))
    return rows


@pytest.fixture
def many_partitions(spark):
    """Sixteen shuffle partitions, not coalesced, so groups really span partitions."""
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_equals_row_number_with_hot_and_null_groups(many_partitions):
    spark = many_partitions
    df = spark.createDataFrame(_rows(7), "a string, b int, o int, uid long").repartition(9)
    got = number_within(df, ["a", "b"], [F.col("o").asc(), F.col("uid").asc()], "pos")
    w = Window.partitionBy("a", "b").orderBy("o", "uid")
    expected = df.withColumn("pos", F.row_number().over(w))
    assert got.rdd.getNumPartitions() > 1
    a = sorted((r.uid, r.pos) for r in got.select("uid", "pos").collect())
    b = sorted((r.uid, r.pos) for r in expected.select("uid", "pos").collect())
    assert a == b


def test_hot_group_lands_in_several_partitions(many_partitions):
    spark = many_partitions
    df = spark.createDataFrame([("hot", i) for i in range(4000)] + [("cold", i) for i in range(10)], "g string, o long")
    got = number_within(df, ["g"], [F.col("o").asc()], "pos")
    parts = got.where("g = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
    hot = [r.pos for r in got.where("g = 'hot'").orderBy("o").collect()]
    assert hot == list(range(1, 4001))
