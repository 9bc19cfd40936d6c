import pytest
from pyspark.sql import functions as F

from jobloom.functions.feed import parse_feed_lines
from jobloom.functions.text import euro_price, resident_number, signed_amount, status_clean
from jobloom.functions.unicode import nfc_lower
from jobloom.plans.derivations import normalize_postcode


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_euro_price(spark):
    values = ["€ 325.000", "€325.000,00", "325000", "$325.000", " 325000 EUR ", "-", "on request", "n.v.t.", "", None]
    assert one_col(spark, values, euro_price) == [325000] * 5 + [None] * 5


def test_signed_amount(spark):
    values = ["-$24000", " $572.000 ", "$1,250", "n/a", None, "  -$5  ", "$" + "9" * 30]
    assert one_col(spark, values, signed_amount) == [-24000, 572000, 1250, None, None, -5, None]


def test_resident_number(spark):
    values = [" 10000000119", "0010000000655", "10000000304.0", "n/a", "-", "", None, "12.5", "1e5", "99999999999999999999"]
    assert one_col(spark, values, resident_number) == [10000000119, 10000000655, 10000000304] + [None] * 7


def test_status_clean(spark):
    values = [" relisted", "SOLD", "under_offer", "pending", None, "\twithdrawn\n"]
    assert one_col(spark, values, status_clean) == ["relisted", "sold", "under_offer", "unknown", "unknown", "withdrawn"]


def test_nfc_lower_merges_composed_and_decomposed(spark):
    values = ["B\u00e9rdijk", "BE\u0301RDIJK", None]
    got = one_col(spark, values, nfc_lower)
    assert got[0] == got[1] == "b\u00e9rdijk" and got[2] is None


def test_postcode_normalisation_is_idempotent(spark):
    spark.udf.register("normalize_postcode", normalize_postcode)
    values = ["1234 ab", " 1234AB ", "1234 a b", "12345 AB", "ABCD 12", None, "1234 ÉB"]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    once = df.select(F.expr("normalize_postcode(p)").alias("n"))
    twice = once.select("n", F.expr("normalize_postcode(n)").alias("m"))
    got = [(r.n, r.m) for r in twice.collect()]
    assert [g[0] for g in got] == ["1234 AB", "1234 AB", "1234 AB", None, None, None, None]
    assert all(n == m for n, m in got)


# Made-up landed lines, deliberately malformed in the ways a feed can be.
FEED_CASES = [
    ('{"id": 10, "firstname": "A", "lastname": "B", "updated_at": "2024-01-02 03:04:05"}', None, 10),
    ('{"id": "11", "firstname": "A", "lastname": null}', None, 11),
    ('\ufeff{"id": 12, "updated_at": null, "email": "x@y"}', None, 12),
    ('  {"id": 13, "firstname": "\\u00c9"}\t', None, 13),
    ('{"id": 14, "firstname": "A",}', "not_json", None),
    ('{"id"', "not_json", None),
    ("", "empty", None),
    ("id,firstname,lastname", "not_json", None),
    ('{"id": 1.5}', "bad_id", None),
    ('{"id": -5}', None, -5),
    ('{"id": "-5"}', "bad_id", None),
    ('{"id": 99999999999999999999}', "bad_id", None),
    ('{"id": "x1"}', "bad_id", None),
    ('{"firstname": "A"}', "bad_id", None),
    ('{"id": 15, "updated_at": "2024-01-02T03:04:05"}', "bad_updated_at", None),
    ("{'id': 16}", "not_json", None),
    ('[{"id": 17}]', "not_json", None),
    ('{"id": 18} {"id": 19}', "not_json", None),
]


@pytest.mark.parametrize("value,reason,id_", FEED_CASES)
def test_feed_line_validation(spark, value, reason, id_):
    df = spark.createDataFrame([(1, "p", 1, value)], "line_id long, path string, line_no long, value string")
    row = parse_feed_lines(df).first()
    assert row.reason == reason
    if reason is None:
        assert row.id == id_
