"""Writing tables and reading them back: formats, save modes, partitioned layouts,
output contracts, incremental loads and a current-state table.

Each job writes to a fresh folder under the session's scratch root (the
cluster's ``spark.checkpoint.dir``) and returns the written data read back, so
the returned DataFrame shows exactly what a consumer of the output would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType
from pyspark.errors import AnalysisException

from jobloom.operators.dedupe import dedupe
from jobloom.plans.tables import table, table_path
from jobloom.session import scratch_path
from jobloom.sources.readers import read_source
from jobloom.sources.writers import write_output

# CSV options that keep text exactly: no trimming, empty text distinct from NULL,
# and timestamps with all six fraction digits.  A file whose texts hold line breaks
# is read by one task, so files are kept to a bounded number of rows.
EXACT_CSV = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": False,
    "escapeQuotes": True,
    "maxRecordsPerFile": 1_000_000,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# On reading, an unquoted empty field is NULL and a quoted one ("") is empty text.
# The parser reports the first as ``nullValue`` and the second as ``emptyValue``;
# a NUL character stands for NULL so that the two stay apart.
EXACT_CSV_READ = {
    **{k: v for k, v in EXACT_CSV.items() if k.startswith(("ignore", "timestamp"))},
    "multiLine": True,
    "lineSep": "\n",
    "nullValue": "\u0000",
    "emptyValue": "",
}
# JSON options that keep timestamps to the microsecond.
EXACT_JSON = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
PERSONS_SCHEMA = "id BIGINT, firstname STRING, lastname STRING, email STRING, updated_at TIMESTAMP_NTZ"
HOUSES_SCHEMA = (
    "house_id BIGINT, resident_id STRING, city STRING, street STRING, house_number STRING, "
    "postcode STRING, asking_price STRING, built_year INT, listed_at TIMESTAMP_NTZ"
)
TOWNS_SCHEMA = "town_id INT, town STRING, province STRING, population BIGINT"


def write_listing_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log written with the default format (Parquet) and save mode (error if
    the target exists), then read back."""
    target = scratch_path(spark, "listing_parquet")
    write_output(table(spark, data_dir, "listing_versions"), {"path": target})
    return read_source(spark, {"path": target, "format": "parquet"})


def write_persons_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resident records written as JSON Lines and read back under the declared schema."""
    target = scratch_path(spark, "persons_json")
    write_output(table(spark, data_dir, "persons"), {"path": target, "format": "json", "options": EXACT_JSON})
    return read_source(spark, {"path": target, "format": "json", "schema": PERSONS_SCHEMA, "options": EXACT_JSON})


def write_houses_csv_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """House rows written as CSV with a header and ``|`` separator, read back typed."""
    target = scratch_path(spark, "houses_csv")
    options = {**EXACT_CSV, "header": True, "sep": "|"}
    write_output(table(spark, data_dir, "houses"), {"path": target, "format": "csv", "options": options})
    read_options = {**EXACT_CSV_READ, "header": True, "sep": "|"}
    return read_source(spark, {"path": target, "format": "csv", "schema": HOUSES_SCHEMA, "options": read_options})


def write_towns_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """The towns list written as XML, one ``town`` element per row, and read back."""
    target = scratch_path(spark, "towns_xml")
    options = {"rowTag": "town", "rootTag": "towns"}
    write_output(table(spark, data_dir, "towns"), {"path": target, "format": "xml", "options": options})
    return read_source(spark, {"path": target, "format": "xml", "schema": TOWNS_SCHEMA,
                               "options": {"rowTag": "town", "ignoreSurroundingSpaces": False}})


def save_modes_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four save modes applied in turn to one target; returns its final content.

    error (new target), append, ignore (target exists: nothing happens), error
    again (fails, target unchanged), overwrite with the larger towns, append.
    """
    target = scratch_path(spark, "save_modes")
    towns = table(spark, data_dir, "towns")
    bands = table(spark, data_dir, "tax_bands").select(
        F.col("band_id").alias("town_id"),
        F.col("lower_eur").cast("string").alias("town"),
        F.col("rate").cast("string").alias("province"),
        F.col("upper_eur").alias("population"),
    )
    write_output(towns, {"path": target, "mode": "error"})
    write_output(towns, {"path": target, "mode": "append"})
    write_output(bands, {"path": target, "mode": "ignore"})
    try:
        write_output(towns, {"path": target, "mode": "error"})
    except AnalysisException:
        pass
    else:
        raise AssertionError("error mode wrote to an existing target")
    write_output(towns.filter(F.col("population") >= 20000), {"path": target, "mode": "overwrite"})
    write_output(towns, {"path": target, "mode": "append"})
    return spark.read.parquet(target)


def houses_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses written with one folder per city and year listed (a derived column), read back."""
    target = scratch_path(spark, "houses_by_city_year")
    houses = table(spark, data_dir, "houses").withColumn("listed_year", F.year("listed_at"))
    write_output(houses, {"path": target, "partitionBy": ["city", "listed_year"]})
    return read_partitioned(spark, target, houses.schema, ["city", "listed_year"])


def read_partitioned(spark: SparkSession, target: str, schema: StructType, partition_cols: list[str]) -> DataFrame:
    """Read a partitioned Parquet output with its declared schema, partition columns last,
    so partition values keep their exact text and type (no inference)."""
    data_fields = [f for f in schema.fields if f.name not in partition_cols]
    part_fields = [schema[c] for c in partition_cols]
    return spark.read.schema(StructType(data_fields + part_fields)).parquet(target)


def persons_partitioned_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resident records copied unchanged into Parquet partitioned by the year updated."""
    target = scratch_path(spark, "persons_by_year")
    persons = table(spark, data_dir, "persons").withColumn("updated_year", F.year("updated_at"))
    write_output(persons, {"path": target, "partitionBy": "updated_year"})
    return read_partitioned(spark, target, persons.schema, ["updated_year"])


# Output contract of the listing export: bound by position, renaming and requiring keys.
LISTING_CONTRACT = StructType([
    StructField("change_ref", LongType(), nullable=False),
    StructField("house_ref", LongType(), nullable=False),
    StructField("price_text", StringType(), nullable=True),
    StructField("changed_at", TimestampNTZType(), nullable=False),
])


def listing_contract_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing changes written under an output contract bound by position, read back."""
    target = scratch_path(spark, "listing_contract")
    rows = table(spark, data_dir, "listing_versions").select("change_id", "house_id", "money", "changed_at")
    write_output(rows, {"path": target, "mode": "overwrite", "schema": LISTING_CONTRACT.jsonValue()})
    return spark.read.parquet(target)


def arrival_day_rows(listing: DataFrame) -> DataFrame:
    """The change log keyed for loading by arrival day: one row per (change, arrival day)."""
    return (
        listing.select("change_id", "house_id", "money", "status", "changed_at", "loaded_at")
        .withColumn("load_date", F.to_date("loaded_at"))
        .distinct()
    )


def load_arrival_days(listing: DataFrame, target: str, days: list | None = None) -> None:
    """Load the given arrival days (all when ``days`` is None) into ``target``,
    partitioned by ``load_date``; only the partitions of those days are replaced, so
    re-running a day is idempotent and leaves the other days untouched."""
    rows = arrival_day_rows(listing)
    if days is not None:
        rows = rows.filter(F.col("load_date").isin(list(days)))
    (
        rows.hint("rebalance", "load_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_date")
        .parquet(target)
    )


def listing_load_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log loaded into a table partitioned by arrival day, then one day re-run.

    Each day's load only replaces its own partition, so loading every day in one
    pass gives the same table as one run per day in date order.
    """
    target = scratch_path(spark, "listing_by_arrival")
    listing = table(spark, data_dir, "listing_versions")
    load_arrival_days(listing, target)
    first_day = listing.select(F.min(F.to_date("loaded_at"))).first()[0]
    if first_day is not None:
        load_arrival_days(listing, target, [first_day])
    schema = StructType.fromDDL(
        "change_id BIGINT, house_id BIGINT, money STRING, status STRING, changed_at TIMESTAMP_NTZ, "
        "loaded_at TIMESTAMP_NTZ, load_date DATE"
    )
    return read_partitioned(spark, target, schema, ["load_date"])


CURRENT_COLUMNS = ["house_id", "change_id", "money", "status", "changed_at", "loaded_at"]


def merge_current(current: DataFrame | None, batch: DataFrame, key: str = "house_id") -> DataFrame:
    """Merge a batch of change rows into a current-state table keyed by ``key``: a new key
    is inserted; an existing one is replaced only by a newer row (greater
    ``changed_at``, then greater ``change_id``), so late older rows never win."""
    rows = batch.select(*CURRENT_COLUMNS)
    union = rows if current is None else current.select(*CURRENT_COLUMNS).unionByName(rows)
    return dedupe(union, key, ["changed_at", "change_id"])


def upsert_batches(spark: SparkSession, batches: list[DataFrame], root: str) -> str:
    """Merge ``batches`` in order into a current-state table kept under ``root``; every
    merge writes a new version folder, so a failed merge never damages the last good
    one.  Returns the folder of the final version."""
    current_path = None
    for version, batch in enumerate(batches):
        current = spark.read.parquet(current_path) if current_path else None
        next_path = f"{root}/version={version:05d}"
        merge_current(current, batch).write.mode("overwrite").parquet(next_path)
        current_path = next_path
    return current_path


def listing_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """A current-state table of listings, one row per house, merged from arrival batches.

    The log is cut into arrival batches by calendar day of ``loaded_at`` and merged
    in day order.  Because the merge keeps the newest row whatever the order,
    consecutive days are merged in three groups (the first day, the middle days,
    the last day), which gives the same table as one merge per day.
    """
    listing = table(spark, data_dir, "listing_versions")
    day = F.to_date("loaded_at")
    bounds = listing.select(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    batches = [
        listing.filter(day == F.lit(bounds.lo)),
        listing.filter((day > F.lit(bounds.lo)) & (day < F.lit(bounds.hi))),
        listing.filter((day == F.lit(bounds.hi)) & (day > F.lit(bounds.lo))),
    ]
    root = scratch_path(spark, "listing_current")
    final = upsert_batches(spark, batches, root)
    return spark.read.parquet(final).select(*CURRENT_COLUMNS)


def scan_listing_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log loaded from Parquet through a source entry, under alias ``lv``."""
    return read_source(spark, {"alias": "lv", "format": "parquet", "path": table_path(data_dir, "listing_versions")})


def houses_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses written as headerless CSV and read back without a schema (columns ``_c0``..)."""
    target = scratch_path(spark, "houses_headerless")
    rows = table(spark, data_dir, "houses").select("house_id", "resident_id", "city", "asking_price", "built_year")
    write_output(rows, {"path": target, "format": "csv", "options": EXACT_CSV})
    return read_source(spark, {"path": target, "format": "csv", "options": EXACT_CSV_READ})
