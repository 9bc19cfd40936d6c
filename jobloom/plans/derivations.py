"""Row-wise derivations: every output row comes from one input row.

These are derive, drop, rename, flatten and explode steps; none of them
shuffles, so each runs as one scan with a fused projection.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobloom.functions.strict_json import strict_json_list, whole_object
from jobloom.functions.text import (
    epoch_seconds_ntz,
    full_name,
    is_price_cut,
    iso_day_of_week,
    mail_domain,
    month_start,
    plain_int,
    seconds_between,
    signed_amount,
    status_clean,
)
from jobloom.functions.unicode import nfc_lower
from jobloom.operators.columns import derive_column, flatten_structs, rename_columns
from jobloom.plans.jobs import build_job
from jobloom.plans.tables import table, table_path

DETAILS_FIELDS = "area_m2: STRING, source: STRING, viewings: STRING, agent: STRING"


def with_parsed_details(df: DataFrame, col: str = "details") -> DataFrame:
    """``df`` with ``valid``, whether the listing details are a strict JSON object, and their typed fields.

    Each field is judged by itself: one of another type is NULL and leaves the others alone.
    """
    text = F.col(col)
    parsed = df.select("*", F.inline(F.array(F.struct(strict_json_list(text, DETAILS_FIELDS).alias("_list")))))
    # Generators keep both the parsing and the check of the whole text from being repeated for every field.
    judged = parsed.select("*", F.inline(F.array(F.struct(whole_object(F.col("_list"), text).alias("_valid")))))
    valid, first = F.col("_valid"), F.get("_list", F.lit(0))
    field = lambda name: F.when(valid, first.getField(name))
    whole = lambda name: F.when(field(name).rlike(r"^-?[0-9]+\z"), field(name).try_cast("int")).alias(name)
    return judged.select(
        *df.columns, valid.alias("valid"), whole("area_m2"), field("source").alias("source"), whole("viewings"),
        F.get_json_object(field("agent"), "$.office").alias("agent_office"),
    )


def listing_price_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two ordered derive steps: the signed whole price from the money text, then thousands."""
    lv = table(spark, data_dir, "listing_versions").select("change_id", "house_id", "money")
    step1 = derive_column(lv, "price_amount", signed_amount("money"))
    return derive_column(step1, "price_thousands", "price_amount div 1000")


def listing_drop_join_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing changes joined to their house, the house side's copy of the key dropped."""
    job = {
        "input": [
            {"alias": "lv", "format": "parquet", "path": table_path(data_dir, "listing_versions")},
            {"alias": "h", "format": "parquet", "path": table_path(data_dir, "houses")},
        ],
        "transformations": [
            {"join": "inner", "other": "h", "on": "lv.house_id = h.house_id"},
            {"drop": "h.house_id"},
        ],
    }
    return build_job(spark, job).select("change_id", "house_id", "changed_at", "city", "street")


# The column renames of the listing log, a swap of the two timestamps included.
LISTING_RENAMES = {
    "changed_at": "loaded_at",
    "loaded_at": "changed_at",
    "money": "price_text",
    "nonexistent": "anything",
}


def listing_rename_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing log with several columns renamed at once, the two timestamps swapped."""
    return rename_columns(table(spark, data_dir, "listing_versions"), LISTING_RENAMES)


def person_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name, accent- and case-insensitive matching key, mail domain and key hash."""
    persons = table(spark, data_dir, "persons")
    named = persons.select("id", full_name("firstname", "lastname").alias("full_name"), "email")
    keyed = named.withColumn("name_key", nfc_lower("full_name"))
    return keyed.select(
        "id",
        "full_name",
        "name_key",
        mail_domain("email").alias("email_domain"),
        F.md5(F.col("name_key").cast("binary")).alias("name_hash"),
    )


def listing_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per square metre from the money text and the floor area in the details JSON."""
    lv = table(spark, data_dir, "listing_versions").select("change_id", "money", "details")
    staged = with_parsed_details(lv).select("change_id", signed_amount("money").alias("price_amount"), "area_m2")
    exact = F.col("price_amount").cast("decimal(20,0)") / F.col("area_m2").cast("decimal(20,0)")
    return staged.select(
        "change_id",
        "price_amount",
        "area_m2",
        F.when(F.col("area_m2") != 0, F.round(exact, 2).cast("double")).alias("price_per_m2"),
        F.when(F.col("price_amount") > 0, F.log10(F.col("price_amount").cast("double"))).alias("log_price"),
    )


def listing_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each change and its arrival delay (timestamps have no time zone)."""
    lv = table(spark, data_dir, "listing_versions")
    return lv.select(
        "change_id",
        "changed_at",
        F.to_date("changed_at").alias("change_date"),
        month_start("changed_at").alias("change_month"),
        iso_day_of_week("changed_at").alias("change_dow"),
        seconds_between("changed_at", "loaded_at").alias("delay_seconds"),
        (F.col("version_ts") == epoch_seconds_ntz("changed_at")).alias("same_second"),
    )


def listing_status_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised status, room counts as numbers and the price-cut flag; no value raises."""
    lv = table(spark, data_dir, "listing_versions")
    return lv.select(
        "change_id",
        status_clean("status").alias("status_clean"),
        plain_int(F.col("rooms.bedrooms")).alias("bedrooms"),
        plain_int(F.col("rooms.bathrooms")).alias("bathrooms"),
        is_price_cut("money").alias("is_price_cut"),
    )


def listing_tags_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag of each listing change, with its 1-based position and the list size."""
    lv = table(spark, data_dir, "listing_versions").select("change_id", "tags")
    return lv.select(
        "change_id",
        F.size("tags").cast("int").alias("n_tags"),
        F.posexplode("tags").alias("pos0", "tag0"),
    ).select(
        "change_id",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.lower("tag0").alias("tag"),
        "n_tags",
    )


def listing_details_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of the details JSON and a compact JSON summary; invalid JSON gives NULLs."""
    lv = table(spark, data_dir, "listing_versions").select("change_id", "house_id", "details")
    summary = F.to_json(F.struct("house_id", "area_m2", "source"))
    return with_parsed_details(lv).select(
        "change_id", "area_m2", "source", "viewings", "agent_office", F.when(F.col("valid"), summary).alias("summary")
    )


@F.pandas_udf(StringType())
def normalize_postcode(postcode: pd.Series) -> pd.Series:
    """``1234 AB`` form of a postcode, or NULL when it is not four digits and two letters.

    White space is removed and letters upper-cased first, so ``1234ab`` and
    `` 1234 ab`` are accepted; the result maps to itself.
    """
    compact = postcode.str.replace(r"\s+", "", regex=True).str.upper()
    ok = compact.str.fullmatch(r"[0-9]{4}[A-Z]{2}").fillna(False).astype(bool)
    formatted = compact.str.slice(0, 4) + " " + compact.str.slice(4, 6)
    return formatted.where(ok, None)


def postcode_udf_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """House postcodes normalised by a caller-supplied function called from a derive step."""
    spark.udf.register("normalize_postcode", normalize_postcode)
    houses = table(spark, data_dir, "houses").select("house_id", "postcode")
    return derive_column(houses, "postcode_norm", "normalize_postcode(postcode)")


def listing_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing log with its struct columns lifted one level (``rooms.bedrooms``, ...);
    the nested ``location.geo``, the tag list and the attribute map are left out."""
    return flatten_structs(table(spark, data_dir, "listing_versions"))
