"""Streaming jobs over the listing change log as it lands.

Rows arrive as files in arrival order and in any batching.  Progress and state
live in the query's checkpoint folder, so a stopped query restarted on the same
checkpoint resumes where it stopped, without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from jobloom.sources.upsert import read_upserted, upsert

CURRENT_STATE_COLUMNS = ["house_id", "change_id", "money", "status", "changed_at"]


def start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None):
    """Start a streaming query; a fresh query keeps its state in ``state_partitions``
    partitions (the setting is read when the query starts, then fixed by its checkpoint)."""
    if not state_partitions:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def landed_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing under ``source`` (a folder or glob), read as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def upsert_epochs(output_path: str):
    """A ``foreachBatch`` sink that upserts each micro-batch's changed rows into a table.

    Each batch lands in its own ``epoch=<id>`` partition, replaced if the batch
    is re-run after a failure, so the write is idempotent; readers take the
    newest value per key over all epochs.
    """

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn("epoch", F.lit(epoch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(output_path)
        )

    return write_batch


def start_current_listing_state(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    buckets: int = 64,
) -> StreamingQuery:
    """Start the query that keeps each house's current listing up to date in ``output_path``.

    Every batch is merged into a table of one row per house, of which it
    rewrites only the buckets of its own houses.  The row with the greatest
    ``changed_at`` (then ``change_id``) wins, so late and repeated rows change
    nothing, and a batch that is run again after a failure does no harm.

    A batch may rewrite the whole table, so their number matters more than
    their size: with ``files_per_batch=None`` all that has landed since the last
    batch is merged at once, however many files it came in.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, output_path, "house_id", ["changed_at", "change_id"], f"batch={batch_id}", buckets)

    # Chosen before the batches are formed, so that only these columns are read from the files.
    rows = landed_stream(spark, source, schema, files_per_batch).select(*CURRENT_STATE_COLUMNS)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_current_listing_state(spark: SparkSession, output_path: str) -> DataFrame:
    """The current-state table: one row per house."""
    return read_upserted(spark, output_path).select(*CURRENT_STATE_COLUMNS)


def start_unique_changes(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the query that appends each change the first time its ``change_id`` is seen.

    Deduplication keeps every seen id in state (no watermark), because a
    redelivery may come however late.  The file sink commits each batch
    exactly once, so a restart neither loses nor repeats rows.
    """
    changes = landed_stream(spark, source, schema, files_per_batch).select("change_id", "house_id", "changed_at")
    unique = changes.dropDuplicates(["change_id"])
    writer = (
        unique.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(writer, spark, state_partitions)


def read_unique_change_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Per day of change: distinct changes and houses among the unique changes so far."""
    unique = spark.read.parquet(output_path)
    return unique.groupBy(F.to_date("changed_at").alias("change_date")).agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("house_id").alias("houses")
    )


def daily_counts(changes: DataFrame, key: list[str], name: str) -> DataFrame:
    """Per day of change, how many distinct ``key`` values have been seen so far.

    Each key is kept once in state however late it comes again, and the day's
    count is a streaming aggregation emitting only the days that changed."""
    dated = changes.select("change_id", "house_id", F.to_date("changed_at").alias("change_date"))
    return dated.dropDuplicates(key).groupBy("change_date").agg(F.count(F.lit(1)).alias(name))


def start_daily_change_counts(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start the two queries that keep per-day counts of distinct changes and of distinct
    houses up to date under ``output_path`` (``changes/`` and ``houses/``).

    Each query upserts the days it changed into per-epoch partitions; counts
    only grow, so readers take the largest count per day.
    """
    queries = []
    for name, key in (("changes", ["change_id"]), ("houses", ["change_date", "house_id"])):
        counts = daily_counts(landed_stream(spark, source, schema, files_per_batch), key, name)
        writer = (
            counts.writeStream.outputMode("update")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .foreachBatch(upsert_epochs(f"{output_path}/{name}"))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(start_with_state_partitions(writer, spark, state_partitions))
    return queries


def read_daily_change_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Per day of change with any change: distinct changes and distinct houses.

    A late change counts in the day it happened, however late it arrived, and a
    redelivered change counts once."""
    changes = spark.read.parquet(f"{output_path}/changes").groupBy("change_date").agg(F.max("changes").alias("changes"))
    houses = spark.read.parquet(f"{output_path}/houses").groupBy("change_date").agg(F.max("houses").alias("houses"))
    return changes.join(houses, "change_date", "full").select(
        "change_date", F.coalesce("changes", F.lit(0)).alias("changes"), F.coalesce("houses", F.lit(0)).alias("houses")
    )
