"""Tables of one row per key, kept in buckets so that a batch rewrites only what it touches.

A key's row always lies in the same ``bucket=<n>`` folder.  A batch is merged
with the buckets of its keys, the result is staged beside them, and only a
complete result replaces them.  A batch that fails midway can be run again
under its name: a finished stage is published as it is, anything else is redone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators.columns import named_column
from jobloom.operators.dedupe import Ordering, dedupe
from jobloom.sources import paths

BUCKET = "bucket"


def upsert(batch: DataFrame, path: str, key: str, order_by: Sequence[Ordering], name: str, buckets: int = 64) -> None:
    """Merge ``batch`` into the table at ``path``: for every key, the first row by ``order_by`` stays.

    Late, older rows and repeated rows change nothing, so batches can come in
    any order.  ``name`` tells this batch from others.  ``buckets`` counts for a
    new table; choose it so that one bucket is a modest file at full size.  A
    batch must not have a column called ``bucket``.
    """
    spark, settings, staged = batch.sparkSession, f"{path}/_buckets", f"{path}/_staged/{name}"
    if not paths.exists(spark, settings):
        paths.write_text(spark, settings, str(buckets))
    buckets = int(paths.read_text(spark, settings))
    rows = batch.withColumn(BUCKET, F.pmod(F.xxhash64(named_column(batch, key)), F.lit(buckets)).cast("int"))
    schema = rows.schema
    if not paths.is_complete_output(spark, staged):
        # At most one number for each bucket comes to the driver.
        touched = [row[0] for row in rows.select(BUCKET).distinct().collect()]
        if not touched:
            return
        if paths.matches(spark, f"{path}/{BUCKET}=*"):
            rows = spark.read.schema(schema).parquet(path).where(F.col(BUCKET).isin(touched)).unionByName(rows)
        dedupe(rows, [BUCKET, key], order_by).write.mode("overwrite").partitionBy(BUCKET).parquet(staged)
    complete = spark.read.schema(schema).parquet(staged)
    complete.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    paths.delete(spark, staged)


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as it stands, one row per key."""
    return spark.read.parquet(path).drop(BUCKET)
