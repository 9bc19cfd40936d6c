"""Reading a job's inputs from their descriptions.

A source description is a dict::

    {"alias": "h", "path": "s3://bucket/houses/*/", "format": "csv",
     "schema": {...struct JSON...} | "id BIGINT, city STRING",
     "options": {"header": true, "sep": ";", "basePath": "..."}}

``format`` defaults to ``text`` (one row per line in column ``value``) and may
name any installed Spark source: parquet, orc, json, csv, xml, text, ...  A
declared schema is used as given, without inference.  Globs and partition
discovery (``key=value`` folders, with ``basePath`` to keep them as columns)
are Spark's own, so filters on partition columns prune folders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators.contract import as_struct_type

DEFAULT_INPUT_FORMAT = "text"


def _option_value(value):
    if isinstance(value, bool):
        return "true" if value else "false"
    return value


def read_source(spark: SparkSession, source: Mapping) -> DataFrame:
    """Load one source and alias it; a source without ``path`` raises ``KeyError``
    before anything is read."""
    path = source.get("path") if isinstance(source, Mapping) else None
    if not path:
        raise KeyError("source description is missing key 'path'")
    reader = spark.read.format(source.get("format", DEFAULT_INPUT_FORMAT))
    if source.get("schema"):
        reader = reader.schema(as_struct_type(source["schema"]))
    options = {k: _option_value(v) for k, v in (source.get("options") or {}).items()}
    df = reader.options(**options).load(path)
    alias = source.get("alias")
    return df.alias(alias) if alias else df


def read_inputs(spark: SparkSession, sources: Mapping | Sequence[Mapping]) -> dict[str, DataFrame]:
    """Load one source or a list of them, keyed by alias in the given order.

    Every source needs an ``alias``; a repeated alias raises ``ValueError``.
    """
    if isinstance(sources, Mapping):
        sources = [sources]
    elif not isinstance(sources, Sequence) or isinstance(sources, (str, bytes)):
        raise ValueError("inputs must be a source description or a list of them")
    frames: dict[str, DataFrame] = {}
    for source in sources:
        if not isinstance(source, Mapping):
            raise ValueError("each input must be a source description")
        alias = source.get("alias")
        if not alias:
            raise KeyError("source description is missing key 'alias'")
        if alias in frames:
            raise ValueError(f"input alias {alias!r} is used twice")
        frames[alias] = read_source(spark, source)
    return frames
