"""Writing a job's output from its description.

An output description is a dict::

    {"path": "...", "format": "parquet", "mode": "error",
     "partitionBy": "city" | ["city", "year"], "options": {...},
     "schema": {...struct JSON...}}

``format`` defaults to Parquet and ``mode`` to ``error`` (fail when the target
exists).  Checks that need no data run first, on the Spark driver: partition columns
must exist, the output contract must fit, and an overwrite may not target a
folder that holds one of the job's own input files (Spark would delete the
input before reading it).  An overwrite of an existing target computes the
result into a new folder first and replaces the target only when it is
complete, so a violated contract or any other failure on the way leaves the
previous content in place.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobloom.operators.contract import apply_contract
from jobloom.session import scratch_path
from jobloom.sources import paths

DEFAULT_OUTPUT_FORMAT = "parquet"
DEFAULT_MODE = "error"
SAVE_MODES = {"error", "errorifexists", "overwrite", "append", "ignore"}


class OutputError(ValueError):
    """The output description cannot be carried out."""


def _partition_columns(output: Mapping) -> list[str]:
    cols = output.get("partitionBy") or []
    return [cols] if isinstance(cols, str) else list(cols)


def check_overwrite_inputs(df: DataFrame, target: str, input_paths: list[str] | None = None) -> None:
    """Refuse to overwrite ``target`` when the job reads from inside it.

    The files that the plan of ``df`` reads count, whatever the job declares:
    an input may be a folder above the target, a glob that matches it, or a
    table that a caller's function opens.  Declared ``input_paths`` (globs
    allowed) are checked as well, since a folder can be empty so far.
    """
    spark = df.sparkSession
    target_q = paths.qualified(spark, target)
    for source in input_paths or ():
        if paths.is_within(target_q, paths.qualified(spark, paths.without_glob(source))):
            raise OutputError(f"refusing to overwrite {target}: the job reads {source} from it")
    for input_file in df.inputFiles():
        if paths.is_within(target_q, input_file):
            raise OutputError(f"refusing to overwrite {target}: the job reads {input_file} from it")


def prepare_output(df: DataFrame, output: Mapping, input_paths: list[str] | None = None) -> DataFrame:
    """Run every check that needs no data and return the DataFrame to write."""
    path = output.get("path")
    if not path:
        raise KeyError("output description is missing key 'path'")
    mode = output.get("mode", DEFAULT_MODE).lower()
    if mode not in SAVE_MODES:
        raise OutputError(f"unknown save mode {mode!r}")
    result = apply_contract(df, output["schema"]) if output.get("schema") else df
    missing = [c for c in _partition_columns(output) if c not in result.columns]
    if missing:
        raise OutputError(f"partition columns {missing} are not in the result {result.columns}")
    if mode == "overwrite":
        check_overwrite_inputs(df, path, input_paths)
    return result


def write_output(df: DataFrame, output: Mapping, input_paths: list[str] | None = None) -> None:
    """Write ``df`` as described; see the module documentation.  ``input_paths`` are
    the paths the job read, when known, for the overwrite guard."""
    result = prepare_output(df, output, input_paths)
    partition_cols = _partition_columns(output)
    for name in partition_cols:
        if isinstance(result.schema[name].dataType, StringType):
            # A folder name cannot hold empty text: it would come back as NULL.
            message = F.lit(f"empty text in partition column {name} cannot be written")
            result = result.withColumn(name, F.when(F.col(f"`{name}`") == "", F.raise_error(message)).otherwise(F.col(f"`{name}`")))
    spark, staged = df.sparkSession, None
    if output.get("mode", DEFAULT_MODE).lower() == "overwrite" and paths.exists(spark, output["path"]):
        staged = scratch_path(spark, "staged_output")
        result.write.parquet(staged)
        result = spark.read.schema(result.schema).parquet(staged)
    if partition_cols:
        # Rebalance on the partition columns: about one file per folder, while
        # adaptive execution still splits a folder that holds most rows.
        result = result.hint("rebalance", *partition_cols)
    options = {k: ("true" if v is True else "false" if v is False else v) for k, v in (output.get("options") or {}).items()}
    writer = result.write.format(output.get("format", DEFAULT_OUTPUT_FORMAT)).mode(
        output.get("mode", DEFAULT_MODE)
    ).options(**options)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(output["path"])
    if staged:
        paths.delete(spark, staged)
