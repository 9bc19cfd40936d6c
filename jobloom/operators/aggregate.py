"""Grouped and global aggregation as a job step."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_aggregate(df: DataFrame, group_by: Sequence[str] | str | None, aggregates: Mapping[str, str]) -> DataFrame:
    """``GROUP BY group_by`` with named Spark SQL aggregate expressions.

    An empty ``group_by`` gives one row over the whole table.  Spark computes
    partial aggregates before the shuffle, so a hot group is combined on the
    map side.
    """
    if not aggregates:
        raise ValueError("an aggregate step needs at least one aggregate")
    keys = [group_by] if isinstance(group_by, str) else list(group_by or [])
    exprs = [F.expr(sql).alias(name) for name, sql in aggregates.items()]
    return df.groupBy(*keys).agg(*exprs) if keys else df.agg(*exprs)
