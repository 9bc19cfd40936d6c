"""Resident records: validating landed feed lines and house resident ids, merging
feed updates into the resident table, and reconciling the two.

Validation jobs write every input row once, to the accepted or the quarantined
part of one table partitioned by ``outcome``; callers read the accepted part
back (partition pruning skips the rest), so the input is parsed in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.feed import parse_feed_lines
from jobloom.functions.text import resident_number, strip_ws
from jobloom.operators.asof import asof_join
from jobloom.operators.dedupe import dedupe
from jobloom.operators.groups import connected_groups, shared_value_links
from jobloom.plans.matching import latest_person_rows
from jobloom.plans.tables import table
from jobloom.session import scratch_path

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
FEED_COLUMNS = ["line_id", "id", "firstname", "lastname", "updated_at"]
QUARANTINE_COLUMNS = ["line_id", "path", "line_no", "value", "reason"]


def validate_feed_lines(lines: DataFrame) -> DataFrame:
    """Each distinct landed line once, with its typed fields and a ``reason`` that is
    NULL for a valid line.  Copies of a line are equal in every column, so
    DISTINCT keeps one of each."""
    return parse_feed_lines(lines.select("line_id", "path", "line_no", "value").distinct())


def write_validated(checked: DataFrame, target: str, accepted_cols: list[str], rejected_cols: list[str]) -> None:
    """Write accepted rows (their ``accepted_cols``) and quarantined rows (their
    ``rejected_cols`` and reason) to one Parquet table partitioned by ``outcome``."""
    columns = list(dict.fromkeys([*accepted_cols, *rejected_cols, "reason"]))
    out = checked.select(
        *columns, F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)).alias("outcome")
    )
    out.write.mode("overwrite").partitionBy("outcome").parquet(target)


def read_outcome(spark: SparkSession, target: str, outcome: str, columns: list[str]) -> DataFrame:
    """One part of a validated table."""
    return spark.read.parquet(target).filter(F.col("outcome") == outcome).select(*columns)


def validate_feed_to(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Validate landed lines into ``target``; return the accepted person updates."""
    write_validated(validate_feed_lines(lines), target, FEED_COLUMNS, QUARANTINE_COLUMNS)
    return read_outcome(spark, target, ACCEPTED, FEED_COLUMNS)


def feed_lines_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed person updates from valid landed lines; invalid lines are quarantined with a reason."""
    target = scratch_path(spark, "feed_validated")
    return validate_feed_to(spark, table(spark, data_dir, "feed_lines"), target)


def feed_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined lines of a validated feed table."""
    return read_outcome(spark, target, QUARANTINED, QUARANTINE_COLUMNS)


def merge_person_updates(persons: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per id: the candidate with the greatest ``updated_at`` among persons rows and
    feed updates (NULL times are not candidates); on a tie a feed update wins."""
    candidates = persons.filter(F.col("updated_at").isNotNull()).select(
        "id", "firstname", "lastname", "updated_at", F.lit("persons").alias("origin"), F.lit(0).alias("_prio")
    ).unionByName(
        updates.filter(F.col("updated_at").isNotNull()).select(
            "id", "firstname", "lastname", "updated_at", F.lit("feed").alias("origin"), F.lit(1).alias("_prio")
        )
    )
    return dedupe(candidates, "id", ["updated_at", "_prio"]).drop("_prio")


def feed_persons_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest resident records after merging valid feed updates; writes the merged table
    and the feed quarantine, and returns the merged table as written."""
    validated = scratch_path(spark, "feed_validated")
    updates = validate_feed_to(spark, table(spark, data_dir, "feed_lines"), validated)
    merged_path = scratch_path(spark, "persons_merged")
    merge_person_updates(table(spark, data_dir, "persons"), updates).write.parquet(merged_path)
    return spark.read.parquet(merged_path)


def feed_persons_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person id on either side: ``new`` (feed only), ``missing`` (persons only),
    ``same`` or ``changed`` names between the latest feed update and the latest record."""
    # Copies of a line are identical, so they cannot change which line wins per
    # id; the lines are parsed without removing copies first.
    lines = table(spark, data_dir, "feed_lines")
    valid = parse_feed_lines(lines).filter(F.col("reason").isNull())
    feed = dedupe(valid, "id", ["updated_at", "line_id"]).select(
        F.col("id").alias("f_id"), F.col("firstname").alias("f_first"), F.col("lastname").alias("f_last")
    )
    persons = latest_person_rows(table(spark, data_dir, "persons")).select(
        F.col("id").alias("p_id"), F.col("firstname").alias("p_first"), F.col("lastname").alias("p_last")
    )
    both = feed.join(persons, feed.f_id == persons.p_id, "full")
    same = strip_ws("f_first").eqNullSafe(strip_ws("p_first")) & strip_ws("f_last").eqNullSafe(strip_ws("p_last"))
    state = (
        F.when(F.col("p_id").isNull(), F.lit("new"))
        .when(F.col("f_id").isNull(), F.lit("missing"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select(F.coalesce("f_id", "p_id").alias("id"), state.alias("state"))


def check_resident_ids(houses: DataFrame) -> DataFrame:
    """Houses with ``resident_key`` (the resident id as a number) and a ``reason``:
    NULL when valid, ``missing`` for NULL or blank text, ``malformed`` otherwise."""
    key = resident_number("resident_id")
    blank = F.col("resident_id").isNull() | (strip_ws("resident_id") == "")
    reason = F.when(blank, F.lit("missing")).when(key.isNull(), F.lit("malformed"))
    return houses.withColumn("resident_key", key).withColumn("reason", reason)


def houses_resident_id_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses with a valid resident id, typed; the others are quarantined with a reason."""
    target = scratch_path(spark, "houses_validated")
    checked = check_resident_ids(table(spark, data_dir, "houses"))
    write_validated(checked, target, ["house_id", "resident_key", "city"], ["house_id", "resident_id"])
    return read_outcome(spark, target, ACCEPTED, ["house_id", "resident_key", "city"])


def listing_resident_at_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing change with the record of the house's resident as it stood at that moment."""
    houses = table(spark, data_dir, "houses").select("house_id", resident_number("resident_id").alias("resident_key"))
    changes = table(spark, data_dir, "listing_versions").select("change_id", "house_id", "changed_at").distinct()
    names = ["firstname", "lastname", "email"]
    # Of versions exported at one time, the one that comes first by name counts.
    records = dedupe(table(spark, data_dir, "persons"), ["id", "updated_at"], [{"col": c, "ascending": True, "nulls": "last"} for c in names])
    found = asof_join(
        changes.join(houses, "house_id", "left"), records.withColumnRenamed("updated_at", "valid_from"),
        "resident_key", "id", "changed_at", "valid_from", [*names, "valid_from"],
    )
    return found.select("change_id", "house_id", "changed_at", "resident_key", *names, "valid_from")


def resident_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residents that share mail addresses, directly or through others, with their group and its size."""
    persons = table(spark, data_dir, "persons").select("id", F.nullif(F.lower(strip_ws("email")), F.lit("")).alias("email_key"))
    groups = connected_groups(shared_value_links(persons, "id", "email_key"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    linked = groups.join(sizes, "group_id")
    return persons.select("id").distinct().join(linked, "id", "left").select(
        "id", F.coalesce("group_id", "id").alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
