"""Opening the housing tables of a data folder.

Every table is one Parquet dataset named after it (``<data_dir>/houses.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "persons", "houses", "listing_versions", "feed_lines", "towns", "tax_bands",
    "orders", "customer",
)
# Tables that are fixed reference lists, with the most rows each may hold.
REFERENCE_TABLE_ROWS = {"towns": 10_000, "tax_bands": 1_000}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
