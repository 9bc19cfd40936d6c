"""Listing histories: how listings move between statuses, how long a price and
status held, and where houses fall in the transfer-tax bands.

Ordering within a house uses the operators of :mod:`jobloom.operators.sequence`,
which split the house with most changes over several tasks when it is too
large for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.text import euro_price, signed_amount, status_clean
from jobloom.operators.joins import broadcast_if_bounded
from jobloom.operators.sequence import by_group_size, running_sum, shifted_values
from jobloom.plans.matching import band_lookup
from jobloom.plans.market import house_provinces
from jobloom.plans.tables import REFERENCE_TABLE_ROWS, table


def _ordered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    lv = table(spark, data_dir, "listing_versions")
    return lv.select("change_id", "house_id", "changed_at", "money", "status").distinct().select(
        "change_id", "house_id", "changed_at",
        status_clean("status").alias("status_clean"),
        signed_amount("money").alias("price_amount"),
    )


def _house_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "listing_versions").select("house_id")


def _change_order():
    return [F.col("changed_at").asc(), F.col("change_id").asc()]


def _transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change but a house's first, with the cleaned status before it."""
    changes = _ordered_changes(spark, data_dir)
    with_prev = shifted_values(changes, ["house_id"], _change_order(), ["status_clean"], -1, "prev_",
                               sized_by=_house_keys(spark, data_dir))
    return with_prev.filter(F.col("prev_status_clean").isNotNull()).select(
        "house_id",
        F.col("prev_status_clean").alias("from_status"),
        F.col("status_clean").alias("to_status"),
        F.year("changed_at").alias("change_year"),
    )


def listing_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a house's listing went from one cleaned status to the next, per year of
    the later change (consecutive changes of one house, in change order)."""
    return _transitions(spark, data_dir).groupBy("from_status", "to_status", "change_year").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("house_id").alias("houses")
    )


def listing_status_transitions_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts per province, for houses in a known town."""
    # One row per house first, so that a busy house is joined only once.
    keys = ["change_year", "from_status", "to_status"]
    per_house = _transitions(spark, data_dir).groupBy("house_id", *keys).agg(F.count(F.lit(1)).alias("transitions"))
    return per_house.join(house_provinces(spark, data_dir), "house_id").groupBy("province", *keys).agg(
        F.sum("transitions").alias("transitions"), F.count(F.lit(1)).alias("houses")
    )


def listing_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a house's listing kept the same status and price.

    Consecutive changes with equal (status, price) form one period: a running
    count of "something changed" flags numbers the periods, and each period
    runs from its first change to the first change of the next period (open
    for the current one).
    """
    return by_group_size(_ordered_changes(spark, data_dir), ["house_id"], _price_periods, _house_keys(spark, data_dir))


def _price_periods(changes: DataFrame, chunks: int) -> DataFrame:
    with_prev = shifted_values(changes, ["house_id"], _change_order(), ["status_clean", "price_amount"], -1, "prev_", chunks)
    first_row = F.col("prev_status_clean").isNull()
    differs = ~F.col("status_clean").eqNullSafe(F.col("prev_status_clean")) | ~F.col("price_amount").eqNullSafe(
        F.col("prev_price_amount")
    )
    flagged = with_prev.withColumn("_starts", (first_row | differs).cast("long"))
    numbered = running_sum(flagged, ["house_id"], _change_order(), "period_no", "_starts", chunks)
    periods = numbered.groupBy("house_id", "period_no").agg(
        F.min("changed_at").alias("valid_from"),
        F.count(F.lit(1)).alias("changes"),
        F.first("status_clean").alias("status_clean"),
        F.first("price_amount").alias("price_amount"),
    )
    with_next = shifted_values(periods, ["house_id"], [F.col("period_no").asc()], ["valid_from"], 1, "next_", chunks)
    return with_next.select(
        "house_id",
        F.col("period_no").cast("int").alias("period_no"),
        "status_clean",
        "price_amount",
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        "changes",
    )


def province_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced houses per province and transfer-tax band, with their total tax."""
    houses = table(spark, data_dir, "houses").select(
        "house_id", "city", euro_price("asking_price").alias("price_eur")
    ).filter(F.col("price_eur").isNotNull())
    towns = broadcast_if_bounded(table(spark, data_dir, "towns"), REFERENCE_TABLE_ROWS["towns"]).select("town", "province")
    placed = band_lookup(houses.join(towns, houses.city == towns.town), table(spark, data_dir, "tax_bands"), "price_eur")
    return placed.groupBy("province", "band_id").agg(
        F.count(F.lit(1)).alias("houses"),
        F.sum(F.col("price_eur") * F.col("rate")).alias("tax_eur"),
        F.avg("price_eur").alias("avg_price_eur"),
    )
