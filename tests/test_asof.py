import random

import pytest
from pyspark.sql import functions as F

from jobloom.operators.asof import asof_join


@pytest.mark.parametrize("chunks", [None, 4])
def test_latest_record_not_after_each_row(spark, chunks):
    rng = random.Random(8)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([*range(20), None])) for i in range(200)]
    records = [(rng.choice([1, 1, 2, None]), rng.choice([*range(0, 20, 2), None]), f"v{i}") for i in range(60)]
    left = spark.createDataFrame(rows + rows[:5], "n int, k int, t int").withColumn("v", F.lit("old"))
    right = spark.createDataFrame(records, "id int, since int, v string")
    out = asof_join(left, right, "k", "id", "t", "since", ["since", "v"], chunks)
    assert out.columns == ["n", "k", "t", "since", "v"]
    expected = []
    for n, k, t in rows + rows[:5]:
        valid = [(s, v) for i, s, v in records if None not in (i, s, k, t) and i == k and s <= t]
        expected.append((n, k, t, *max(valid, default=(None, None))))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(expected, key=str)


def test_empty_sides(spark):
    left = spark.createDataFrame([(1, 5)], "k int, t int")
    right = spark.createDataFrame([(1, 5, "a")], "k int, t int, v string")
    assert asof_join(left, right.where("false"), "k", "k", "t", "t", ["v"]).collect() == [(1, 5, None)]
    assert asof_join(left.where("false"), right, "k", "k", "t", "t", ["v"]).isEmpty()
