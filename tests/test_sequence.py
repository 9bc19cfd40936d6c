import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobloom.operators.sequence import neighbour_values, number_rows, running_sum


def _skewed(spark, n=6000):
    # Key 0 holds about a third of all rows; t has ties within keys.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("k"),
        (F.col("id") % 211).alias("t"),
        F.col("id").alias("u"),
        (F.col("id") % 4).alias("w"),
    )


def test_running_sum_matches_a_window(spark):
    df = _skewed(spark)
    ours = running_sum(df, ["k"], [F.col("t").asc(), F.col("u").asc()], "s", weight="w", chunks=7)
    w = Window.partitionBy("k").orderBy("t", "u").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    brute = df.withColumn("s", F.sum("w").over(w))
    assert ours.exceptAll(brute).count() == 0 and brute.exceptAll(ours).count() == 0


def test_number_rows_matches_row_number_with_descending_order(spark):
    df = _skewed(spark)
    ours = number_rows(df, ["k"], [F.col("t").desc(), F.col("u").desc()], "n", chunks=5)
    brute = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(F.desc("t"), F.desc("u"))))
    assert ours.exceptAll(brute).count() == 0 and ours.count() == df.count()


def test_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (1, 1)], "k int, t int")
    out = number_rows(df, ["k"], ["t"], "n", chunks=3)
    assert {(r.k, r.t, r.n) for r in out.collect()} == {(None, 1, 1), (None, 2, 2), (1, 1, 1)}


def test_neighbour_values_match_lag_and_lead(spark):
    df = _skewed(spark, 3000)
    numbered = number_rows(df, ["k"], ["t", "u"], "pos", chunks=4)
    prev = neighbour_values(numbered, ["k"], "pos", ["u"], -1, "prev_")
    nxt = neighbour_values(numbered, ["k"], "pos", ["u"], 1, "next_")
    w = Window.partitionBy("k").orderBy("t", "u")
    brute = df.select("u", F.lag("u").over(w).alias("p"), F.lead("u").over(w).alias("q"))
    got = prev.select("u", F.col("prev_u").alias("p")).join(nxt.select("u", F.col("next_u").alias("q")), "u")
    assert got.exceptAll(brute).count() == 0 and brute.exceptAll(got).count() == 0


def test_plain_and_chunked_plans_agree(spark):
    df = _skewed(spark, 4000)
    plain = running_sum(df, ["k"], ["t", "u"], "s", weight="w")
    chunked = running_sum(df, ["k"], ["t", "u"], "s", weight="w", chunks=6)
    assert plain.exceptAll(chunked).count() == 0 and chunked.exceptAll(plain).count() == 0


def test_shifted_values_both_plans(spark):
    from jobloom.operators.sequence import shifted_values

    df = _skewed(spark, 3000)
    w = Window.partitionBy("k").orderBy("t", "u")
    brute = df.withColumn("prev_u", F.lag("u").over(w))
    for chunks in (None, 5):
        got = shifted_values(df, ["k"], ["t", "u"], ["u"], -1, "prev_", chunks=chunks)
        assert got.select(brute.columns).exceptAll(brute).count() == 0


def test_group_size_setting_switches_to_chunks(spark):
    from jobloom.operators.sequence import MAX_GROUP_ROWS_CONF, groups_fit

    df = _skewed(spark, 3000)
    largest = df.groupBy("k").count().agg(F.max("count")).first()[0]
    assert groups_fit(df, ["k"], largest) and not groups_fit(df, ["k"], largest - 1)
    spark.conf.set(MAX_GROUP_ROWS_CONF, "100")
    try:
        out = number_rows(df, ["k"], ["t", "u"], "n")
        brute = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("t", "u")))
        assert out.exceptAll(brute).count() == 0
    finally:
        spark.conf.unset(MAX_GROUP_ROWS_CONF)


def test_only_large_groups_are_cut_into_chunks(spark):
    from jobloom.operators.sequence import MAX_GROUP_ROWS_CONF, by_group_size

    keys = F.when(F.col("id") < 500, F.lit(None)).when(F.col("id") < 900, F.lit(-1)).otherwise(F.col("id") % 50)
    df = spark.range(3000).select(keys.alias("k"), F.col("id").alias("t"))
    spark.conf.set(MAX_GROUP_ROWS_CONF, "100")
    try:
        parts = by_group_size(df, ["k"], lambda rows, chunks: rows.withColumn("cut", F.lit(chunks > 0))).groupBy("k", "cut").count().collect()
    finally:
        spark.conf.unset(MAX_GROUP_ROWS_CONF)
    assert {(r["k"], r["count"]) for r in parts if r["cut"]} == {(None, 500), (-1, 400)}
    assert {(r["k"], r["count"]) for r in parts if not r["cut"]} == {(k, 42) for k in range(50)}


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_overlapping_bands_give_the_same_rows_at_any_row_bound(spark, max_broadcast_rows):
    from jobloom.plans.matching import band_lookup

    bands = spark.createDataFrame([(1, 0, 1000), (2, 10, 20), (3, 900, None)], "band_id int, lower_eur long, upper_eur long")
    values = spark.createDataFrame([(500,), (15,), (950,), (-1,), (None,)], "price_eur long")
    rows = band_lookup(values, bands, "price_eur", max_broadcast_rows).collect()
    assert sorted((r["price_eur"], r["band_id"]) for r in rows) == [(15, 1), (15, 2), (500, 1), (950, 1), (950, 3)]


def test_default_bound_chunks_a_group_above_a_million_rows(spark, capsys):
    # 1.2 million rows, nine tenths of them under one key: above the default bound,
    # so the chunked plan runs without any setting changed.
    df = spark.range(1_200_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(-1)).alias("k"),
        F.col("id").alias("t"),
    )
    out = number_rows(df, ["k"], [F.col("t").desc()], "n")
    out.explain()
    # The chunked plan reads the checkpointed chunks back; the plain window would not.
    assert "ExistingRDD" in capsys.readouterr().out
    hot = out.filter("k = -1").agg(F.min("n"), F.max("n"), F.countDistinct("n"), F.count("*")).first()
    assert tuple(hot) == (1, 1_080_000, 1_080_000, 1_080_000)
    first = out.filter("k = -1 AND n = 1").first()
    assert first.t == 1_199_999


def test_sizing_conf_targets_partition_size():
    from jobloom.session import sizing_conf

    conf = sizing_conf(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409_600
    small = sizing_conf(10 * 1024**2, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24


@pytest.mark.parametrize("chunks", [None, 3])
def test_fractional_weights_keep_their_fractions(spark, chunks):
    df = spark.createDataFrame([(1, 1, 0.5), (1, 2, 0.7), (2, 1, 0.25)], "k int, t int, w double")
    got = {(r.k, r.t): r.total for r in running_sum(df, ["k"], ["t"], "total", "w", chunks).collect()}
    assert got == {(1, 1): 0.5, (1, 2): 1.2, (2, 1): 0.25}
