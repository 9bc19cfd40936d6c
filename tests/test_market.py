import random

import pytest
from pyspark.sql import functions as F

from jobloom.plans import market
from tests.compare import duckdb_rows


def test_blocks_cover_every_range_of_months_once(spark):
    df = spark.range(40).selectExpr("cast(id AS int) AS a").crossJoin(spark.range(41).selectExpr("cast(id AS int) AS b")).where("a < b")
    for row in df.select("a", "b", market.covering_blocks("a", "b", 6).alias("blocks")).collect():
        months = [m for level, block in row.blocks for m in range(block << level, (block + 1) << level)]
        assert sorted(months) == list(range(row.a, row.b))
        assert len(row.blocks) <= 12


@pytest.mark.parametrize("chunks", [None, 3])
def test_market_periods_follow_the_changes(spark, chunks):
    rng = random.Random(9)
    statuses = ["listed", " Relisted", "sold", "withdrawn", "under_offer", None]
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), rng.randrange(40), rng.choice(statuses)) for i in range(150)]
    df = spark.createDataFrame(rows, "change_id int, house_id int, t int, status string").withColumn("changed_at", F.expr("timestamp_ntz'2024-01-01' + make_dt_interval(t)"))
    expected, opened = [], {}
    for i, house, t, status in sorted(rows, key=lambda r: (r[2], r[0])):
        status = (status or "").strip().lower()
        if status in market.OPENING:
            opened.setdefault(house, t)
        elif status in market.CLOSING and house in opened:
            expected.append((house, opened.pop(house), t, status))
    found = market.market_periods(df.drop("t"), chunks).selectExpr(
        "house_id", "datediff(opened_at, timestamp_ntz'2024-01-01')", "datediff(closed_at, timestamp_ntz'2024-01-01')", "outcome"
    )
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_index_stays_within_its_error(spark, data_root, folder):
    sql = r"""
        WITH m AS (SELECT unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH)) AS price_month FROM listing_versions),
        c AS (SELECT house_id, price_month, arg_max(coalesce(money, ''), (changed_at, change_id)) AS money
              FROM m JOIN listing_versions ON changed_at < price_month + INTERVAL 1 MONTH GROUP BY ALL),
        p AS (SELECT *, try_cast(nullif(regexp_replace(money, '[^0-9]', '', 'g'), '') AS BIGINT) AS price FROM c WHERE NOT regexp_matches(money, '^\s*-'))
        SELECT province, price_month, list(price) FROM p JOIN houses USING (house_id) JOIN towns ON city = town WHERE price > 0 GROUP BY ALL"""
    expected = {(province, month): prices for province, month, prices in duckdb_rows(sql, f"{data_root}/{folder}")[1]}
    found = market.province_price_index(spark, f"{data_root}/{folder}").collect()
    assert {(r.province, r.price_month): r.priced for r in found} == {key: len(prices) for key, prices in expected.items()}
    assert len(found) == len(expected)
    for row in found:
        prices = expected[row.province, row.price_month]
        error = max(1, 0.01 * len(prices))
        for q, value in ((0.5, row.p50_eur), (0.9, row.p90_eur)):
            assert value in prices
            assert sum(p < value for p in prices) <= q * len(prices) + error
            assert sum(p <= value for p in prices) >= q * len(prices) - error
