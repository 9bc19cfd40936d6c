"""Jobs written as documents: the job runner applied to the housing and order tables.

Paths in a document may use ``${name}`` placeholders, filled in when the
document is loaded (the data folder, an output folder).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.plans.jobs import build_job, document_text, job_result, load_document, run_chain, run_job, run_job_file
from jobloom.plans.tables import table_path
from jobloom.session import scratch_path
from jobloom.sources import paths
from jobloom.sources.readers import read_source

# SQL text of a resident id read as a whole number, for join predicates in documents.
RESIDENT_NUMBER_SQL = (
    "try_cast(nullif(regexp_extract(regexp_replace({col}, '^\\\\s+|\\\\s+$', ''), "
    "'^([0-9]+)(\\\\.0)?$', 1), '') AS BIGINT)"
)


def segment_job(data_dir: str) -> dict:
    """Per market segment: customers who have ordered, and the value of each one's
    latest order in cents, as one described job."""
    return {
        "input": [
            {"alias": "o", "format": "parquet", "path": table_path(data_dir, "orders")},
            {"alias": "c", "format": "parquet", "path": table_path(data_dir, "customer")},
        ],
        "transformations": [
            {"dedupe": ["o_custkey"], "order_by": ["o_orderdate", "o_orderkey"]},
            {"join": "inner", "other": "c", "on": "o.o_custkey = c.c_custkey"},
            {"drop": "c.c_custkey"},
            {"col": "cents", "value": "CAST(round(o_totalprice * 100) AS BIGINT)"},
            {"group_by": ["c_mktsegment"], "aggregate": {"customers": "count(*)", "latest_cents": "sum(cents)"}},
        ],
    }


def segment_latest_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who have ordered and the total of their latest orders, per market segment."""
    return build_job(spark, segment_job(data_dir))


def run_document(spark: SparkSession, document: Mapping) -> DataFrame:
    """Run any job document and return its output as written (read back in its format)."""
    run_job(spark, document)
    out = document["output"]
    return read_source(spark, {"path": out["path"], "format": out.get("format", "parquet"),
                               "options": out.get("options") or {}})


def job_run_any_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """A bundled job document run end to end: deduplicate the change log, derive columns,
    join houses and towns, aggregate per province, year and status, write partitioned."""
    doc = load_document("listing_with_city_report.json", data_dir=data_dir.rstrip("/"),
                        output=scratch_path(spark, "listing_city_report"))
    return run_document(spark, doc)


def agent_office_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per estate agent's office: a job kept in a file and run by that file's path."""
    root = scratch_path(spark, "agent_office_sales")
    job = document_text("agent_office_sales.json", data_dir=data_dir.rstrip("/"), output=f"{root}/report")
    paths.write_text(spark, f"{root}/job.json", job)
    (output,) = run_job_file(spark, f"{root}/job.json")
    return spark.read.parquet(output)


def _status_job(data_dir: str, output: str) -> dict:
    return {
        "input": {"alias": "lv", "format": "parquet", "path": table_path(data_dir, "listing_versions")},
        "transformations": [{"col": "status_clean", "value": "lower(trim(status))"}],
        "output": {"path": output, "format": "parquet", "mode": "error"},
    }


def job_result_without_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """A described job's result taken for inspection; its output is never written."""
    job = _status_job(data_dir, scratch_path(spark, "never_written"))
    job["transformations"].append({"drop": "agent_note"})
    return job_result(spark, job)


def keep_sold(df: DataFrame) -> DataFrame:
    """A caller's table function: sold listings only, a few columns."""
    return df.filter(F.col("status_clean") == "sold").select(
        "change_id", "house_id", "money", "changed_at", "status_clean"
    )


def listing_sold_user_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """A described job on the change log, then the caller's own table function, then the write."""
    job = _status_job(data_dir, scratch_path(spark, "sold_listings"))
    run_job(spark, job, keep_sold)
    return spark.read.parquet(job["output"]["path"])


def residents_chain(data_dir: str, root: str) -> list[dict]:
    """Three jobs: latest residents (b), residents per city (d), residents without a house (e).

    Jobs 2 and 3 name ``b`` by its path, so they read what job 1 wrote.
    """
    b, d, e = f"{root}/b", f"{root}/d", f"{root}/e"
    houses = {"alias": "houses", "format": "parquet", "path": table_path(data_dir, "houses")}
    match = "b.id = " + RESIDENT_NUMBER_SQL.format(col="houses.resident_id")
    return [
        {
            "input": {"alias": "persons", "format": "parquet", "path": table_path(data_dir, "persons")},
            "transformations": [{"dedupe": "id", "order_by": "updated_at"}],
            "output": {"path": b, "mode": "overwrite"},
        },
        {
            "input": [b, houses],
            "transformations": [
                {"join": "inner", "other": "houses", "on": match},
                {"group_by": ["city"], "aggregate": {"residents": "count(DISTINCT b.id)"}},
            ],
            "output": {"path": d, "mode": "overwrite"},
        },
        {
            "input": [b, houses],
            "transformations": [{"join": "left_anti", "other": "houses", "on": match}],
            "output": {"path": e, "mode": "overwrite"},
        },
    ]


def job_chain_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The residents job chain loaded from its bundled JSON document (a list of jobs with
    ``${data_dir}`` and ``${root}`` placeholders) and run in order; returns output d."""
    jobs = load_document("residents_chain.json", data_dir=data_dir.rstrip("/"),
                         root=scratch_path(spark, "residents_chain_doc"))
    outputs = run_chain(spark, jobs)
    return spark.read.parquet(outputs[1])


def job_chain_residents_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The residents job chain run in order; returns output d, residents per city."""
    jobs = residents_chain(data_dir, scratch_path(spark, "residents_chain"))
    outputs = run_chain(spark, jobs)
    return spark.read.parquet(outputs[1])


def input_row_counts(spark: SparkSession, sources: list[Mapping]) -> DataFrame:
    """One row per input alias with the number of rows read through it.

    All counts run as one Spark job (a union of global counts); a repeated
    alias is rejected before anything is read.
    """
    from functools import reduce

    from jobloom.sources.readers import read_inputs

    frames = read_inputs(spark, sources)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(alias).alias("alias"), "rows")
              for alias, df in frames.items()]
    return reduce(DataFrame.unionByName, counts)


# Columns of the house files when the city lives only in the folder names.
HOUSE_FILE_COLUMNS = ["house_id", "resident_id", "street", "house_number", "postcode", "asking_price",
                      "built_year", "listed_at"]
HOUSE_FILES_SCHEMA = (
    "house_id BIGINT, resident_id STRING, street STRING, house_number STRING, postcode STRING, "
    "asking_price STRING, built_year INT, listed_at TIMESTAMP_NTZ, city STRING"
)
# Output contract of the city name length export.
CITY_LENGTH_CONTRACT = {
    "type": "struct",
    "fields": [
        {"name": "house_id", "type": "long", "nullable": True, "metadata": {}},
        {"name": "city", "type": "string", "nullable": True, "metadata": {}},
        {"name": "city_str_len", "type": "integer", "nullable": False, "metadata": {}},
        {"name": "city_str_len_plus_one", "type": "integer", "nullable": False, "metadata": {}},
    ],
}


def partitioned_houses_source(root: str, glob: str = "*", schema: str | None = HOUSE_FILES_SCHEMA) -> dict:
    """Source description of house CSV files under ``root/city=<name>/`` (header line,
    city recovered from the folder names through ``basePath``)."""
    source = {
        "alias": "houses",
        "format": "csv",
        "path": f"{root.rstrip('/')}/city={glob}",
        "options": {"basePath": root, "header": True, "multiLine": True, "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
                    "ignoreTrailingWhiteSpace": False, "nullValue": "\u0000", "emptyValue": "",
                    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    }
    if schema:
        source["schema"] = schema
    return source


def city_name_length_job(houses_root: str, output: str) -> dict:
    """Add the city name length and length plus one to every house and write JSON
    partitioned by length, under the enforced output contract."""
    drops = [{"drop": c} for c in HOUSE_FILE_COLUMNS if c != "house_id"]
    return {
        "input": partitioned_houses_source(houses_root),
        "transformations": drops + [
            {"col": "city_str_len", "value": "length(city)"},
            {"col": "city_str_len_plus_one", "value": "city_str_len + 1"},
        ],
        "output": {"format": "json", "path": output, "mode": "overwrite", "partitionBy": "city_str_len",
                   "schema": CITY_LENGTH_CONTRACT},
    }


def export_city_name_lengths(spark: SparkSession, houses_root: str, output: str) -> DataFrame:
    """Run the city name length export and return the written rows, read back under the contract."""
    job = city_name_length_job(houses_root, output)
    run_job(spark, job)
    written = read_source(spark, {"path": output, "format": "json", "schema": CITY_LENGTH_CONTRACT})
    return written.select("house_id", "city", "city_str_len", "city_str_len_plus_one")


def count_houses_per_city(spark: SparkSession, houses_root: str) -> DataFrame:
    """Houses per city value from the city-partitioned house files, as a described job."""
    job = {
        "input": partitioned_houses_source(houses_root),
        "transformations": [{"group_by": ["city"], "aggregate": {"houses": "count(*)"}}],
    }
    return build_job(spark, job)


PERSONS_JSON_SCHEMA = "id BIGINT, firstname STRING, lastname STRING, email STRING, updated_at TIMESTAMP_NTZ"
EXPORT_SCHEMA = (
    "id BIGINT, firstname STRING, lastname STRING, email STRING, updated_at TIMESTAMP_NTZ, house_id BIGINT, "
    "city STRING, street STRING, house_number STRING, postcode STRING, asking_price STRING, built_year INT, "
    "listed_at TIMESTAMP_NTZ"
)
MICROS_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def residents_with_houses_job(persons_json: str, houses_csv: str, output: str) -> dict:
    """Join resident records (JSON Lines) to house rows (header CSV, untyped) on the
    resident id read as a number, drop the house-side key and write JSON Lines."""
    match = "persons.id = " + RESIDENT_NUMBER_SQL.format(col="houses.resident_id")
    return {
        "input": [
            {"alias": "persons", "format": "json", "path": persons_json, "schema": PERSONS_JSON_SCHEMA,
             "options": MICROS_JSON},
            {"alias": "houses", "format": "csv", "path": houses_csv,
             "options": {"header": True, "multiLine": True, "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                         "nullValue": "\u0000", "emptyValue": ""}},
        ],
        "transformations": [
            {"join": "inner", "other": "houses", "on": match},
            {"drop": "houses.resident_id"},
            {"col": "house_id", "value": "CAST(house_id AS BIGINT)"},
            {"col": "built_year", "value": "CAST(built_year AS INT)"},
            {"col": "listed_at", "value": "CAST(listed_at AS TIMESTAMP_NTZ)"},
        ],
        "output": {"format": "json", "path": output, "mode": "overwrite", "options": MICROS_JSON},
    }


def export_residents_with_houses(spark: SparkSession, persons_json: str, houses_csv: str, output: str) -> DataFrame:
    """Run the residents-with-houses export and return the written JSON read back."""
    run_job(spark, residents_with_houses_job(persons_json, houses_csv, output))
    return read_source(spark, {"path": output, "format": "json", "schema": EXPORT_SCHEMA, "options": MICROS_JSON})
