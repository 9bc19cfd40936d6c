"""Profiles of a table's columns: rows, nulls, blanks and estimated distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import CharType, StringType, VarcharType

from jobloom.operators.columns import flatten_structs, named_column

#: Binary logarithm of the size of the distinct-count sketches; their standard error is 0.6 %.
SKETCH_SIZE = 15


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column of ``df``, from one pass over it.

    ``column_name``, ``row_count``, ``null_count``, ``blank_count`` (text that is
    empty or only white space; 0 for other types) and ``distinct_est``, an
    estimate of the different values that are not null.  Structs are lifted one
    level as ``parent.child``; arrays, maps and deeper structs are left out.
    Each task keeps a few kilobytes per column, whatever the number of rows.
    """
    flat = flatten_structs(df)
    counts = []
    for i, field in enumerate(flat.schema.fields):
        value = named_column(flat, field.name)
        text = isinstance(field.dataType, (StringType, CharType, VarcharType))
        counts += [
            F.count(value).alias(f"filled{i}"),
            (F.count_if(value.rlike(r"\A\s*\z")) if text else F.lit(0).cast("long")).alias(f"blank{i}"),
            # Sketches pass over empty text, hence the mark before each value.
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), SKETCH_SIZE)).alias(f"distinct{i}"),
        ]
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("row_count"),
            (F.col("row_count") - F.col(f"filled{i}")).alias("null_count"),
            F.col(f"blank{i}").alias("blank_count"),
            F.col(f"distinct{i}").alias("distinct_est"),
        )
        for i, name in enumerate(flat.columns)
    ]
    return flat.agg(F.count("*").alias("row_count"), *counts).select(F.inline(F.array(*rows)))
