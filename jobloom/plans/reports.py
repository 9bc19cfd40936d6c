"""Reports: grouped and global aggregates over houses and the listing change log.

Aggregations pre-aggregate on the map side, so the one house that holds a
large share of all listing changes is combined before the shuffle.  Where a
report also joins, it aggregates first and joins the (much smaller) result.
The fixed reference lists (towns, tax bands) are broadcast after a bounded
row-count check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.functions.text import (
    days_between,
    euro_price,
    micros_between,
    month_start,
    resident_number,
    signed_amount,
    status_clean,
    trimmed_lower,
)
from jobloom.operators.aggregate import group_aggregate
from jobloom.operators.dedupe import dedupe
from jobloom.operators.joins import broadcast_if_bounded
from jobloom.operators.profile import profile_columns
from jobloom.plans.tables import REFERENCE_TABLE_ROWS, table



def _one_day():
    return F.expr("INTERVAL 1 DAY")


def _towns(spark: SparkSession, data_dir: str) -> DataFrame:
    return broadcast_if_bounded(table(spark, data_dir, "towns"), REFERENCE_TABLE_ROWS["towns"])


def latest_listing_rows(listing: DataFrame) -> DataFrame:
    """Each house's current listing row: greatest ``changed_at``, then greatest ``change_id``."""
    return dedupe(listing, "house_id", ["changed_at", "change_id"])


def city_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city (exact text): number of houses and a summary of their asking prices in euros."""
    houses = table(spark, data_dir, "houses").select("city", euro_price("asking_price").alias("price_eur"))
    return group_aggregate(houses, ["city"], {
        "houses": "count(*)",
        "priced": "count(price_eur)",
        "min_eur": "min(price_eur)",
        "max_eur": "max(price_eur)",
        "avg_eur": "avg(price_eur)",
    })


def listing_status_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listing changes and houses per cleaned status and year of change."""
    lv = table(spark, data_dir, "listing_versions")
    return (
        lv.select(
            status_clean("status").alias("status_clean"),
            F.year("changed_at").alias("change_year"),
            "change_id",
            "house_id",
        )
        .groupBy("status_clean", "change_year")
        .agg(F.countDistinct("change_id").alias("changes"), F.countDistinct("house_id").alias("houses"))
    )


def listing_global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of whole-log totals: rows, distinct changes and houses, time span, late rows."""
    lv = table(spark, data_dir, "listing_versions")
    return lv.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("change_id").alias("changes"),
        F.countDistinct("house_id").alias("houses"),
        F.min("changed_at").alias("first_change"),
        F.max("changed_at").alias("last_change"),
        F.count(F.when(F.col("loaded_at") > F.col("changed_at") + _one_day(), 1)).alias("late_rows"),
    )


def province_price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and average asking price of the houses of each province (city equal to a town)."""
    houses = table(spark, data_dir, "houses").select("city", euro_price("asking_price").alias("price_eur"))
    towns = _towns(spark, data_dir).select("town", "province")
    matched = houses.join(towns, houses.city == towns.town)
    return matched.groupBy("province").agg(
        F.count(F.lit(1)).alias("houses"),
        F.sum("price_eur").alias("total_eur"),
        F.avg("price_eur").alias("avg_eur"),
        F.countDistinct("town").alias("towns"),
    )


def approx_houses_changed_per_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per month: an estimate of the distinct houses changed (HyperLogLog++, relative
    standard deviation ``rsd``) and the exact number of distinct changes."""
    lv = table(spark, data_dir, "listing_versions").withColumn("change_month", month_start("changed_at"))
    # A distinct count beside the estimate would shuffle one whole sketch per change.
    houses = lv.groupBy("change_month").agg(
        F.approx_count_distinct("house_id", rsd).alias("houses_est"), F.lit(None).cast("long").alias("changes")
    )
    changes = lv.select("change_month", "change_id").distinct().groupBy("change_month").agg(
        F.lit(None).cast("long").alias("houses_est"), F.count("change_id").alias("changes")
    )
    return houses.union(changes).groupBy("change_month").agg(
        F.max("houses_est").alias("houses_est"), F.max("changes").alias("changes")
    )


def approx_price_quantiles_per_city(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per city with a price: the exact count and estimated median and 90th percentile
    asking price (rank error at most ``1/accuracy`` of the count)."""
    houses = (
        table(spark, data_dir, "houses")
        .select("city", euro_price("asking_price").alias("price_eur"))
        .filter(F.col("price_eur").isNotNull())
    )
    q = F.percentile_approx("price_eur", [0.5, 0.9], accuracy)
    return (
        houses.groupBy("city")
        .agg(F.count(F.lit(1)).alias("priced"), q.alias("_q"))
        .select(
            "city",
            "priced",
            F.col("_q")[0].alias("p50_eur"),
            F.col("_q")[1].alias("p90_eur"),
        )
    )


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lower-cased feature tag: distinct listing changes carrying it and their houses."""
    lv = table(spark, data_dir, "listing_versions")
    tags = lv.select(
        "change_id",
        "house_id",
        F.explode(F.array_distinct(F.transform("tags", lambda t: F.lower(t)))).alias("tag"),
    ).filter(F.col("tag").isNotNull())
    return tags.groupBy("tag").agg(
        F.countDistinct("change_id").alias("changes"), F.countDistinct("house_id").alias("houses")
    )


def energy_label_of_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of houses per energy label of their current listing (NULL when absent)."""
    lv = table(spark, data_dir, "listing_versions").select("house_id", "change_id", "changed_at", "attrs")
    current = latest_listing_rows(lv)
    return (
        current.select(F.col("attrs").getItem("energy_label").alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("houses"))
    )


def matched_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses whose resident id names a person in ``persons``, with that id as ``resident_key``."""
    houses = table(spark, data_dir, "houses").select(
        "house_id", "city", resident_number("resident_id").alias("resident_key")
    ).filter(F.col("resident_key").isNotNull())
    person_ids = table(spark, data_dir, "persons").select(F.col("id").alias("resident_key")).distinct()
    return houses.join(person_ids, "resident_key", "left_semi")


def residents_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known town: distinct residents and houses among houses matched to a person."""
    towns = _towns(spark, data_dir).select("town_id", "town")
    houses = matched_houses(spark, data_dir)
    return (
        houses.join(towns, houses.city == towns.town)
        .groupBy("town_id", "town")
        .agg(F.countDistinct("resident_key").alias("residents"), F.countDistinct("house_id").alias("houses"))
    )


def unique_changes(listing: DataFrame, *columns: str) -> DataFrame:
    """One row per ``change_id``: rows equal in ``change_id`` are redelivered copies,
    equal in every column, so DISTINCT over the projection is enough."""
    return listing.select("change_id", *columns).distinct()


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: changes loaded, those more than a day late, and the worst delay in hours."""
    lv = table(spark, data_dir, "listing_versions")
    changes = lv.groupBy("change_id").agg(
        F.min("loaded_at").alias("loaded_at"), F.max("changed_at").alias("changed_at")
    )
    delay_hours = micros_between("changed_at", "loaded_at") / F.lit(3_600_000_000.0)
    return (
        changes.select(
            F.to_date("loaded_at").alias("load_date"),
            (F.col("loaded_at") > F.col("changed_at") + _one_day()).alias("is_late"),
            delay_hours.alias("delay_hours"),
        )
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("arrived"),
            F.count(F.when(F.col("is_late"), 1)).alias("late"),
            F.max("delay_hours").alias("max_delay_hours"),
        )
    )


def province_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and month of change: distinct changes and houses and the mean positive price."""
    changes = unique_changes(table(spark, data_dir, "listing_versions"), "house_id", "money", "changed_at")
    houses = table(spark, data_dir, "houses").select("house_id", "city")
    towns = _towns(spark, data_dir).select("town", "province")
    price = signed_amount("money")
    return (
        changes.join(houses, "house_id")
        .join(towns, F.col("city") == F.col("town"))
        .select(
            "province",
            month_start("changed_at").alias("change_month"),
            "change_id",
            "house_id",
            F.when(price > 0, price).alias("positive_price"),
        )
        .groupBy("province", "change_month")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.countDistinct("house_id").alias("houses"),
            F.avg("positive_price").alias("avg_price"),
        )
    )


def stale_listings(spark: SparkSession, data_dir: str, idle_days: int = 180) -> DataFrame:
    """Houses still listed (or relisted) whose current listing is more than ``idle_days``
    older than the last change in the whole log."""
    lv = table(spark, data_dir, "listing_versions")
    as_of = lv.select(F.max("changed_at")).scalar()
    current = latest_listing_rows(lv.select("house_id", "change_id", "changed_at", "status"))
    return (
        current.select(
            "house_id",
            trimmed_lower("status").alias("status_clean"),
            F.col("changed_at").alias("last_changed_at"),
        )
        .filter(F.col("status_clean").isin("listed", "relisted"))
        .filter(F.col("last_changed_at") < as_of - F.expr(f"INTERVAL {int(idle_days)} DAYS"))
        .withColumn("days_idle", days_between("last_changed_at", as_of))
    )


def house_change_counts(listing: DataFrame) -> DataFrame:
    """Per house in the log: distinct changes and the first and last change time."""
    return listing.groupBy("house_id").agg(
        F.countDistinct("change_id").alias("changes"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
    )


def top_busy_houses_per_city(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Per city, the houses with the most distinct listing changes, ranks ``<= top`` with ties."""
    counts = house_change_counts(table(spark, data_dir, "listing_versions")).select("house_id", "changes")
    houses = table(spark, data_dir, "houses").select("house_id", "city")
    ranked = counts.join(houses, "house_id").withColumn(
        "rank", F.rank().over(Window.partitionBy("city").orderBy(F.col("changes").desc()))
    )
    return ranked.filter(F.col("rank") <= top).select("city", "house_id", "changes", "rank")


def houses_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every house with its number of distinct listing changes (0 when none) and last change."""
    counts = house_change_counts(table(spark, data_dir, "listing_versions"))
    houses = table(spark, data_dir, "houses").select("house_id", "city")
    return houses.join(counts, "house_id", "left").select(
        "house_id",
        "city",
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
        "last_changed_at",
    )


def orphan_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses that appear in the change log but not in the house table, with their changes."""
    counts = house_change_counts(table(spark, data_dir, "listing_versions"))
    houses = table(spark, data_dir, "houses").select("house_id")
    return counts.join(houses, "house_id", "left_anti").select(
        "house_id", "changes", "first_changed_at", "last_changed_at"
    )


def input_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, blanks and estimated distinct values of every column of the input tables."""
    names = ("persons", "houses", "listing_versions", "feed_lines", "towns", "tax_bands")
    profiles = [profile_columns(table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in names]
    return reduce(DataFrame.unionByName, profiles)
