"""Latest, earliest and ordered views of versioned records.

Top-1 per key is a ``row_number``/``rank`` filter that Spark pre-limits on the
map side.  Jobs that need every row in order (audit numbering, previous
value, trailing counts, validity intervals) use the chunked running sums of
:mod:`jobloom.operators.sequence`, so the house holding a large share of the
change log is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.functions.text import signed_amount
from jobloom.operators.dedupe import dedupe
from jobloom.operators.sequence import by_group_size, running_sum, shifted_values
from jobloom.plans.tables import table


def latest_listing_per_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one listing row per house: one changed most recently (ties: any one)."""
    return dedupe(table(spark, data_dir, "listing_versions"), "house_id", "changed_at")


def latest_listing_keep_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row that shares its house's most recent change time."""
    return dedupe(table(spark, data_dir, "listing_versions"), "house_id", "changed_at", keep_ties=True)


def first_person_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest exported version of each person; a NULL export time sorts first."""
    return dedupe(table(spark, data_dir, "persons"), "id", "updated_at", ascending=True)


def latest_person_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently exported version of each person; a NULL export time loses."""
    return dedupe(table(spark, data_dir, "persons"), "id", "updated_at")


def feed_lines_default_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines deduplicated with no key or order given: the first column is the key."""
    return dedupe(table(spark, data_dir, "feed_lines"))


def listing_dedupe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row with its position ``_rn`` in its house, newest first, and
    ``keep_record`` = keep for position 1, drop otherwise."""
    return dedupe(table(spark, data_dir, "listing_versions"), "house_id", "changed_at", audit=True)


def house_lowest_asking_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each house's change with its lowest asking price, the latest on ties; the latest change if it never had one."""
    amount = signed_amount("money")
    changes = table(spark, data_dir, "listing_versions").select(
        "house_id", "change_id", F.when(amount > 0, amount).alias("price_eur"), "status", "changed_at"
    )
    return dedupe(changes, "house_id", [{"col": "price_eur", "ascending": True, "nulls": "last"}, "changed_at", "change_id"])


def _unique_changes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    # Rows equal in change_id are redelivered copies, equal in every column, so
    # DISTINCT over a projection keeps one row per change (a hash aggregate that
    # also combines copies before the shuffle).
    lv = table(spark, data_dir, "listing_versions")
    return lv.select("change_id", *columns).distinct()


def _house_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The house key of every log row: groups here are at least as large as in any
    projection of the log, and measuring them reads a single column."""
    return table(spark, data_dir, "listing_versions").select("house_id")


def _change_order():
    return [F.col("changed_at").asc(), F.col("change_id").asc()]


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change with the previous asking price of the same house and the difference."""
    changes = _unique_changes(spark, data_dir, "house_id", "changed_at", "money").select(
        "change_id", "house_id", "changed_at", signed_amount("money").alias("price_amount")
    )
    with_prev = shifted_values(changes, ["house_id"], _change_order(), ["price_amount"], -1, "prev_",
                               sized_by=_house_keys(spark, data_dir))
    return with_prev.select(
        "change_id",
        "house_id",
        "changed_at",
        "price_amount",
        F.col("prev_price_amount").alias("prev_amount"),
        (F.col("price_amount") - F.col("prev_price_amount")).alias("delta"),
    )


def listing_running_counts(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Each change's position in its house's history and the number of the house's
    changes in the ``days`` days up to and including its change time.

    Where a house's history fits one task, this is a row number and a
    range-framed count over one window.  Otherwise the trailing count is a
    difference of two running counts (changes at or before this row's time,
    minus changes before the window start), read off one chunked ordered pass
    in which every change also contributes two weightless marker rows: one at
    the window start (sorted before real rows of the same time) and one at its
    own time (sorted after them).
    """
    changes = _unique_changes(spark, data_dir, "house_id", "changed_at")
    return by_group_size(changes, ["house_id"], lambda rows, chunks: _running_counts(rows, days, chunks), _house_keys(spark, data_dir))


def _running_counts(changes: DataFrame, days: int, chunks: int) -> DataFrame:
    if not chunks:
        trailing = F.expr(
            "count(1) OVER (PARTITION BY house_id ORDER BY changed_at "
            f"RANGE BETWEEN INTERVAL {int(days)} DAYS PRECEDING AND CURRENT ROW)"
        )
        seq = F.row_number().over(Window.partitionBy("house_id").orderBy(*_change_order()))
        return changes.select("change_id", "house_id", "changed_at", seq.alias("seq"), trailing.alias("changes_30d"))
    span = F.expr(f"INTERVAL {int(days)} DAYS")
    events = changes.select(
        "change_id", "house_id", F.col("changed_at").alias("real_at"),
        F.explode(F.array(
            F.struct(F.lit(0).alias("kind"), (F.col("changed_at") - span).alias("at")),
            F.struct(F.lit(1).alias("kind"), F.col("changed_at").alias("at")),
            F.struct(F.lit(2).alias("kind"), F.col("changed_at").alias("at")),
        )).alias("e"),
    ).select("change_id", "house_id", "real_at", "e.kind", "e.at")
    counted = running_sum(
        events,
        ["house_id"],
        [F.col("at").asc(), F.col("kind").asc(), F.col("change_id").asc()],
        "_cum",
        weight=(F.col("kind") == 1).cast("long"),
        chunks=chunks,
    )
    return counted.groupBy("change_id").agg(
        F.first("house_id").alias("house_id"),
        F.first("real_at").alias("changed_at"),
        F.max(F.when(F.col("kind") == 1, F.col("_cum"))).cast("int").alias("seq"),
        (F.max(F.when(F.col("kind") == 2, F.col("_cum"))) - F.max(F.when(F.col("kind") == 0, F.col("_cum"))))
        .cast("bigint").alias("changes_30d"),
    )


def person_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person versions as validity intervals: each version is valid until the next one."""
    persons = table(spark, data_dir, "persons").filter(F.col("updated_at").isNotNull())
    # Versions exported at the same instant are merged, keeping one whole version.
    versions = persons.groupBy("id", "updated_at").agg(
        F.first(F.struct("firstname", "lastname", "email")).alias("_v")
    ).select("id", "updated_at", "_v.*")
    with_next = shifted_values(versions, ["id"], [F.col("updated_at").asc()], ["updated_at"], 1, "next_",
                               sized_by=persons.select("id"))
    return with_next.select(
        "id",
        F.col("updated_at").alias("valid_from"),
        F.col("next_updated_at").alias("valid_to"),
        "firstname",
        "lastname",
        "email",
        F.col("next_updated_at").isNull().alias("is_current"),
    )
