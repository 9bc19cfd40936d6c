"""The ordered-scan queries give the same answer when their groups are treated as
too large for one task, so the chunked plan runs on the real tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from jobloom.operators.sequence import MAX_GROUP_ROWS_CONF
from jobloom.plans import history, versions
from jobloom.plans.tables import table
from tests.compare import diff_multisets

SQL_DIR = Path(__file__).resolve().parent.parent / "jobloom" / "plans" / "sql"


@pytest.fixture()
def tiny_groups(spark):
    spark.conf.set(MAX_GROUP_ROWS_CONF, "20")
    yield
    spark.conf.unset(MAX_GROUP_ROWS_CONF)


@pytest.mark.parametrize("module,name", [
    (versions, "listing_price_changes"),
    (versions, "listing_running_counts"),
    (history, "listing_price_periods"),
    (history, "listing_status_transitions"),
])
def test_chunked_plan_matches_sql(spark, sf001, tiny_groups, module, name):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert not diff_multisets(getattr(module, name)(spark, sf001), sql, sf001)


def test_chunked_audit_numbers_every_house(spark, sf001, tiny_groups):
    out = versions.listing_dedupe_audit(spark, sf001)
    stats = out.groupBy("house_id").agg(
        F.count("*").alias("n"), F.max("_rn").alias("hi"), F.countDistinct("_rn").alias("d"),
        F.sum((F.col("keep_record") == "keep").cast("int")).alias("keeps"),
    )
    assert stats.filter("hi != n OR d != n OR keeps != 1").count() == 0
    assert out.count() == table(spark, sf001, "listing_versions").count()


def test_chunked_version_history(spark, sf001, tiny_groups):
    out = versions.person_version_history(spark, sf001)
    spark.conf.unset(MAX_GROUP_ROWS_CONF)
    plain = versions.person_version_history(spark, sf001)
    cols = ["id", "valid_from", "valid_to", "is_current"]
    assert out.select(cols).exceptAll(plain.select(cols)).count() == 0
    assert out.count() == plain.count()
