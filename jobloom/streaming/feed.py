"""Continuous ingestion of landed feed lines into typed person updates.

Each line is validated as in batch validation; invalid lines go to the
quarantine part of the output.  A ``line_id`` seen in an earlier batch adds
nothing (stateful deduplication), and the file sink's commit log makes a stop
and restart lose and repeat nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from jobloom.functions.feed import parse_feed_lines
from jobloom.plans.residents import ACCEPTED, FEED_COLUMNS, QUARANTINE_COLUMNS, QUARANTINED
from jobloom.streaming.listings import start_with_state_partitions

FEED_LINES_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("path", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
])


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the query that turns landed lines under ``source`` into ``output_path``,
    partitioned by ``outcome`` (accepted or quarantined)."""
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source).dropDuplicates(["line_id"])
    checked = parse_feed_lines(lines)
    columns = list(dict.fromkeys(FEED_COLUMNS + QUARANTINE_COLUMNS))
    out = checked.select(
        *columns, F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)).alias("outcome")
    )
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("outcome")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(writer, spark, state_partitions)


def read_ingested(spark: SparkSession, output_path: str, outcome: str = ACCEPTED) -> DataFrame:
    """The accepted person updates (or the quarantined lines) ingested so far."""
    rows = spark.read.parquet(output_path).filter(F.col("outcome") == outcome)
    return rows.select(*(FEED_COLUMNS if outcome == ACCEPTED else QUARANTINE_COLUMNS))
