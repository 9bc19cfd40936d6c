import pytest
from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from jobloom.operators.dedupe import dedupe
from tests.fixtures import meter_readings


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_latest_per_key(spark):
    out = dedupe(meter_readings(spark), "meter", ["read_at", "kwh"])
    assert rows(out, "meter", "kwh") == [("A", 9), ("B", 1), (None, 4)]


def test_latest_tie_keeps_one_of_the_tied_rows(spark):
    got = dict(rows(dedupe(meter_readings(spark), "meter", "read_at"), "meter", "kwh"))
    assert got.pop("A") in (7, 9) and got == {"B": 1, None: 4}


def test_keep_ties(spark):
    out = dedupe(meter_readings(spark), "meter", "read_at", keep_ties=True)
    assert rows(out, "meter", "kwh") == [("A", 7), ("A", 9), ("B", 1), (None, 4)]


def test_earliest_takes_a_missing_time_first(spark):
    out = dedupe(meter_readings(spark), "meter", "read_at", ascending=True)
    assert rows(out, "meter", "kwh") == [("A", 99), ("B", 1), (None, 3)]


def test_audit_keeps_every_row(spark):
    out = dedupe(meter_readings(spark), "meter", ["read_at", "kwh"], audit=True)
    assert out.columns[-2:] == ["_rn", "keep_record"]
    places = {r.kwh: (r["_rn"], r.keep_record) for r in out.collect()}
    assert places == {
        9: (1, "keep"), 7: (2, "drop"), 5: (3, "drop"), 99: (4, "drop"), 4: (1, "keep"), 3: (2, "drop"), 1: (1, "keep")
    }


def test_default_key_is_first_column(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    out = dedupe(df)
    assert sorted(r.k for r in out.collect()) == [1, 2]


def test_null_key_is_one_group_and_null_order_loses_descending(spark):
    df = spark.createDataFrame([(None, 1), (None, None), (None, 3), (5, None)], "k int, t int")
    out = dedupe(df, "k", "t")
    assert {tuple(r) for r in out.collect()} == {(None, 3), (5, None)}


def test_null_order_wins_ascending(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (1, 3)], "k int, t int")
    assert [tuple(r) for r in dedupe(df, "k", "t", ascending=True).collect()] == [(1, None)]


def test_composite_key(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (1, "b", 0)], "x int, y string, t int")
    assert rows(dedupe(df, ["x", "y"], "t"), "x", "y", "t") == [(1, "a", 2), (1, "b", 0)]


def test_existing_rn_column_survives(spark):
    df = spark.createDataFrame([(1, 9, 1), (1, 8, 2)], "k int, _rn int, t int")
    out = dedupe(df, "k", "t")
    assert out.columns == ["k", "_rn", "t"] and tuple(out.first()) == (1, 8, 2)


def test_no_columns_raises_and_no_rows_is_fine(spark):
    with pytest.raises(IndexError):
        dedupe(spark.range(3).select())
    empty = spark.createDataFrame([], "k int, t int")
    assert dedupe(empty, "k", "t").count() == 0


def test_dedupe_is_idempotent(spark):
    once = dedupe(meter_readings(spark), "meter", ["read_at", "kwh"])
    assertDataFrameEqual(dedupe(once, "meter", ["read_at", "kwh"]), once)


def test_top1_is_limited_before_the_shuffle(spark, capsys):
    dedupe(meter_readings(spark), "meter", "read_at").explain("formatted")
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("max_group_rows", [None, "500"])
def test_audit_numbers_a_hot_key_exactly(spark, max_group_rows):
    # One key holds most rows; positions must still be exactly 1..n, whether the
    # key is numbered in one window or split into chunks.
    if max_group_rows:
        spark.conf.set("jobloom.sequence.maxGroupRows", max_group_rows)
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(-1)).alias("k"),
        (F.col("id") % 97).alias("t"),
    )
    out = dedupe(df, "k", "t", audit=True)
    hot = out.filter("k = -1")
    stats = hot.agg(F.min("_rn"), F.max("_rn"), F.countDistinct("_rn"), F.count("*")).first()
    assert tuple(stats) == (1, 4500, 4500, 4500)
    keep = hot.filter("keep_record = 'keep'").first()
    spark.conf.unset("jobloom.sequence.maxGroupRows")
    assert keep.t == 96


@pytest.mark.parametrize("latest", ["t", {"col": "t"}, {"col": "t", "ascending": False, "nulls": "first"}])
def test_direction_and_nulls_per_column(spark, latest):
    order = [{"col": "price", "ascending": True, "nulls": "last"}, latest]
    rows_in = [(1, None, 9), (1, 5, 1), (1, 5, 2), (1, 7, 8), (2, None, 1), (2, None, 3)]
    df = spark.createDataFrame(rows_in, "k int, price int, t int")
    assert {tuple(r) for r in dedupe(df, "k", order).collect()} == {(1, 5, 2), (2, None, 3)}


def test_sort_expressions_order_too(spark):
    df = spark.createDataFrame([(1, None), (1, -5), (1, 3)], "k int, t int")
    assert dedupe(df, "k", F.abs("t").desc()).first()["t"] == -5
    assert dedupe(df, "k", F.col("t").desc_nulls_first()).first()["t"] is None


@pytest.mark.parametrize("order", [{"ascending": True}, {"col": "t", "nulls": "least"}, {"col": "t", "asc": True}])
def test_malformed_orderings_raise(spark, order):
    with pytest.raises(ValueError):
        dedupe(spark.createDataFrame([(1, 1)], "k int, t int"), "k", order)


def test_flattened_and_internal_names(spark):
    df = spark.createDataFrame([(1, 1, "x"), (1, 2, "y"), (2, 0, "z")], "`a.k` int, `a.t` int, _rank string")
    for out in (dedupe(df, "a.k", "a.t"), dedupe(df, order_by="a.t"), dedupe(df, "a.k", "a.t", audit=True).filter("_rn = 1").drop("_rn", "keep_record")):
        assert out.columns == df.columns
        assert {tuple(r) for r in out.collect()} == {(1, 2, "y"), (2, 0, "z")}


def test_audit_without_order_spreads_a_hot_key(spark):
    spark.conf.set("jobloom.sequence.maxGroupRows", "500")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(6000, numPartitions=6).select(F.lit("hot").alias("k"), "id")
        out = dedupe(df, "k", audit=True).withColumn("task", F.spark_partition_id())
        got = out.collect()
    finally:
        spark.conf.unset("jobloom.sequence.maxGroupRows")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r["_rn"] for r in got) == list(range(1, 6001))
    assert sum(r.keep_record == "keep" for r in got) == 1
    assert len({r.task for r in got}) > 1
