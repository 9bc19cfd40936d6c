"""Texts that a lenient reader would accept, cut or change."""

import pytest

from jobloom.functions.feed import parse_feed_lines
from jobloom.plans.derivations import with_parsed_details
from jobloom.plans.storage import EXACT_CSV, EXACT_CSV_READ
from jobloom.sources.readers import read_source
from jobloom.sources.writers import write_output


def test_feed_lines_must_be_one_object(spark):
    # Made-up lines, damaged on purpose.
    lines = {
        '{"id": 1}': None,
        '\n {"id": 2, "updated_at": "2024-01-01 10:00:00"}': None,
        '{"id": 1}]garbage}': "not_json",
        '{"id": 1}, {"id": 2}': "not_json",
        '{"id": 1} x': "not_json",
        '{"id": "1\\n"}': "bad_id",
        '{"id": 1, "updated_at": "2024-01-01 10:00:00\\n"}': "bad_updated_at",
    }
    got = parse_feed_lines(spark.createDataFrame([(line,) for line in lines], "value string"))
    assert {r.value: r.reason for r in got.collect()} == lines


def test_details_fields_are_judged_one_by_one(spark):
    rows = {
        '\n{"area_m2": 80, "viewings": "many", "source": "web", "agent": {"office": "a"}}': (True, 80, "web", None, "a"),
        '{"area_m2": 80.5, "agent": "none", "viewings": -3}': (True, None, None, -3, None),
        '{"area_m2": 80} trailing': (False, None, None, None, None),
        "{'area_m2': 80}": (False, None, None, None, None),
        '{"area_m2": 80': (False, None, None, None, None),
        "{}": (True, None, None, None, None),
        None: (False, None, None, None, None),
    }
    got = with_parsed_details(spark.createDataFrame([(text,) for text in rows], "details string")).collect()
    assert {r.details: tuple(r[1:]) for r in got} == rows


def test_csv_keeps_line_breaks_and_empty_text(spark, workdir):
    texts = ["a\nb", "a\r\nb", "a\rb", "\n", "", None, ' "q", ']
    df = spark.createDataFrame(list(enumerate(texts)), "i int, s string")
    target = f"{workdir}/breaks"
    write_output(df, {"path": target, "format": "csv", "options": EXACT_CSV})
    back = read_source(spark, {"path": target, "format": "csv", "schema": "i INT, s STRING", "options": EXACT_CSV_READ})
    assert sorted(map(tuple, back.collect())) == list(enumerate(texts))


def test_empty_text_in_a_partition_column_fails(spark, workdir):
    df = spark.createDataFrame([(1, ""), (2, "x")], "i int, p string")
    with pytest.raises(Exception, match="empty text in partition column p"):
        write_output(df, {"path": f"{workdir}/parts", "partitionBy": "p"})
