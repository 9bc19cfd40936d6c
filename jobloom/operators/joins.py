"""Joins as job steps, and broadcasting behind a size check.

Join strategy is left to Spark: with adaptive execution a side that turns out
small at run time is broadcast, and a skewed partition of a sort-merge join is
split and its partner partition replicated.  A side is broadcast explicitly
only after :func:`broadcast_if_bounded` has proved it small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_TYPES = {
    "inner", "cross", "outer", "full", "fullouter", "full_outer", "left", "leftouter",
    "left_outer", "right", "rightouter", "right_outer", "semi", "leftsemi", "left_semi",
    "anti", "leftanti", "left_anti",
}


def bounded_rows(df: DataFrame, max_rows: int) -> int | None:
    """The row count of ``df`` if it is at most ``max_rows``, else None.

    Reads at most ``max_rows + 1`` rows, so the check is cheap even when the
    table turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def broadcast_if_bounded(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows; otherwise ``df``
    unchanged, so Spark shuffles both sides instead."""
    return F.broadcast(df) if bounded_rows(df, max_rows) is not None else df


def join_step(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    on: str | Sequence[str] | None = None,
) -> DataFrame:
    """Join the running result to another input.

    ``on`` is a Spark SQL predicate over alias-qualified columns
    (``"lv.house_id = h.house_id"``, ranges and compound conditions included)
    or a list of column names both sides share.  Both key columns survive a
    predicate join; drop one with a drop step.  ``on`` may be omitted only for
    ``cross``.
    """
    kind = how.lower()
    if kind not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}")
    if on is None or on == "" or on == []:
        if kind != "cross":
            raise ValueError("a join step needs 'on' unless it is a cross join")
        return left.crossJoin(right)
    condition = F.expr(on) if isinstance(on, str) else list(on)
    return left.join(right, condition, kind)
