"""Joins between residents, houses, towns, tax bands and the change log.

Towns and tax bands are fixed reference lists; they are broadcast after a
bounded row-count check proves them small.  Every other join is left to
Spark's planner, where adaptive execution splits the partition of a hot key
(such as the busiest house of the change log) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.text import euro_price, full_name, resident_number
from jobloom.operators.dedupe import dedupe
from jobloom.operators.joins import bounded_rows, broadcast_if_bounded
from jobloom.plans.jobs import build_job
from jobloom.plans.tables import REFERENCE_TABLE_ROWS, table, table_path
from jobloom.sources.readers import read_inputs


def _towns(spark: SparkSession, data_dir: str) -> DataFrame:
    return broadcast_if_bounded(table(spark, data_dir, "towns"), REFERENCE_TABLE_ROWS["towns"])


def houses_with_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses whose city is exactly a known town, with the town id and province."""
    houses = table(spark, data_dir, "houses").select("house_id", "city")
    towns = _towns(spark, data_dir).select("town_id", "town", "province")
    return houses.join(towns, houses.city == towns.town).select("house_id", "city", "town_id", "province")


def houses_towns_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses and towns matched on city = town, unmatched rows of both sides kept.

    A sort-merge full outer join holds all rows of one key from both sides in
    memory, and a city can hold a large share of all houses.  With the towns
    proven small, the same rows come from a broadcast left join (houses are
    not shuffled at all) plus the towns that no house city names.
    """
    houses = table(spark, data_dir, "houses").select("house_id", "city")
    towns = table(spark, data_dir, "towns").select("town_id", "town")
    if bounded_rows(towns, REFERENCE_TABLE_ROWS["towns"]) is None:
        return houses.join(towns, houses.city == towns.town, "full").select("house_id", "city", "town_id", "town")
    matched = houses.join(F.broadcast(towns), houses.city == towns.town, "left")
    cities = houses.select(F.col("city").alias("_city")).distinct()
    lonely = towns.join(cities, towns.town == cities._city, "left_anti").select(
        F.lit(None).cast("bigint").alias("house_id"), F.lit(None).cast("string").alias("city"), "town_id", "town"
    )
    return matched.select("house_id", "city", "town_id", "town").unionByName(lonely)


def _resident_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    # Semi and anti joins only ask whether a key exists, so each key once is
    # enough; the distinct also collapses a resident with very many houses
    # before the shuffle.
    return (
        table(spark, data_dir, "houses")
        .select(resident_number("resident_id").alias("resident_key"))
        .filter(F.col("resident_key").isNotNull())
        .distinct()
    )


def persons_with_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows referred to by at least one house, each as often as in ``persons``."""
    persons = table(spark, data_dir, "persons")
    keys = _resident_keys(spark, data_dir)
    return persons.join(keys, persons.id == keys.resident_key, "left_semi")


def persons_without_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows no house refers to."""
    persons = table(spark, data_dir, "persons")
    keys = _resident_keys(spark, data_dir)
    return persons.join(keys, persons.id == keys.resident_key, "left_anti")


def band_lookup(priced: DataFrame, bands: DataFrame, value_col: str, max_broadcast_rows: int = REFERENCE_TABLE_ROWS["tax_bands"]) -> DataFrame:
    """Attach to each row of ``priced`` every band with ``lower_eur <= value < upper_eur``
    (``upper_eur`` NULL meaning unbounded).

    Bands may overlap; a value then comes once for each band it lies in.  A band
    table of at most ``max_broadcast_rows`` rows is marked for broadcast, which
    changes the plan and not the rows.
    """
    in_band = (F.col("lower_eur") <= F.col(value_col)) & (
        F.col("upper_eur").isNull() | (F.col(value_col) < F.col("upper_eur"))
    )
    return priced.join(broadcast_if_bounded(bands, max_broadcast_rows), in_band)


def houses_tax_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced house in its transfer-tax band, with the tax on its price."""
    houses = (
        table(spark, data_dir, "houses")
        .select("house_id", euro_price("asking_price").alias("price_eur"))
        .filter(F.col("price_eur").isNotNull())
    )
    bands = table(spark, data_dir, "tax_bands")
    placed = band_lookup(houses, bands, "price_eur")
    return placed.select("house_id", "price_eur", "band_id", (F.col("price_eur") * F.col("rate")).alias("tax_eur"))


def towns_band_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every town paired with every tax band: the grid of a town-by-band report.

    Both sides are fixed reference lists, so the product has a known size.
    """
    towns = table(spark, data_dir, "towns").select("town_id", "town")
    bands = broadcast_if_bounded(table(spark, data_dir, "tax_bands"), REFERENCE_TABLE_ROWS["tax_bands"])
    return towns.crossJoin(bands.select("band_id", "lower_eur", "upper_eur"))


def listing_house_town_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two chained join steps: each change to its house, then the house's city to its town."""
    job = {
        "input": [
            {"alias": "lv", "format": "parquet", "path": table_path(data_dir, "listing_versions")},
            {"alias": "h", "format": "parquet", "path": table_path(data_dir, "houses")},
            {"alias": "t", "format": "parquet", "path": table_path(data_dir, "towns")},
        ],
        "transformations": [
            {"join": "inner", "other": "h", "on": "lv.house_id = h.house_id"},
            {"drop": "h.house_id"},
            {"join": "inner", "other": "t", "on": "h.city = t.town"},
        ],
    }
    return build_job(spark, job).select("change_id", "house_id", "city", "town_id", "province", "changed_at")


def house_pairs_same_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of houses registered to the same resident, the house table read under two aliases."""
    path = table_path(data_dir, "houses")
    inputs = read_inputs(spark, [
        {"alias": "a", "format": "parquet", "path": path},
        {"alias": "b", "format": "parquet", "path": path},
    ])
    a = inputs["a"].select(F.col("house_id").alias("house_a"), resident_number("resident_id").alias("resident_key"))
    b = inputs["b"].select(F.col("house_id").alias("house_b"), resident_number("resident_id").alias("key_b"))
    pairs = a.join(b, (a.resident_key == b.key_b) & (a.house_a < b.house_b))
    return pairs.select("resident_key", "house_a", "house_b")


def latest_person_rows(persons: DataFrame) -> DataFrame:
    """Each person's latest version: greatest ``updated_at`` (NULL last), ties broken by the
    smallest first name, then last name (NULLs last)."""
    names = [{"col": name, "ascending": True, "nulls": "last"} for name in ("firstname", "lastname")]
    return dedupe(persons, "id", ["updated_at", *names])


def house_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per house: province of its town, current resident's name and the
    status and price of its current listing."""
    houses = table(spark, data_dir, "houses").select(
        "house_id", "city", resident_number("resident_id").alias("resident_key")
    )
    towns = _towns(spark, data_dir).select(F.col("town").alias("_town"), "province")
    persons = latest_person_rows(table(spark, data_dir, "persons")).select(
        F.col("id").alias("resident_key"), full_name("firstname", "lastname").alias("resident_name")
    )
    listing = dedupe(
        table(spark, data_dir, "listing_versions").select("house_id", "change_id", "changed_at", "status", "money"),
        "house_id",
        ["changed_at", "change_id"],
    ).select("house_id", "status", "money")
    return (
        houses.join(towns, houses.city == towns._town, "left")
        .join(persons, "resident_key", "left")
        .join(listing, "house_id", "left")
        .select("house_id", "city", "province", "resident_name", "status", "money")
    )
