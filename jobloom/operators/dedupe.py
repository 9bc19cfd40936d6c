"""Keep the latest (or earliest) row per key.

The normal modes filter ``row_number() = 1`` or ``rank() = 1`` directly on the
window, which Spark turns into a partial ``WindowGroupLimit`` before the
shuffle: every map task forwards only its own best rows per key, so a hot key
costs no more than any other.  The audit mode keeps every row, so it numbers
rows with the chunked running sum of :mod:`jobloom.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.operators.columns import free_name, named_column
from jobloom.operators.sequence import number_rows

RANK_COL = "_rn"
AUDIT_COL = "keep_record"

#: A column to order by: its name, a mapping with ``col``, ``ascending`` and ``nulls``, or a sort expression.
Ordering = str | Mapping | Column


def _as_list(value: Ordering | Sequence[Ordering] | None) -> list:
    if value is None or isinstance(value, (str, Mapping, Column)):
        return [] if value is None or isinstance(value, str) and not value else [value]
    return list(value)


def _sort_column(df: DataFrame, order: Ordering, ascending: bool) -> Column:
    if isinstance(order, Column):
        return order
    if isinstance(order, str):
        order = {"col": order}
    unknown = set(order) - {"col", "ascending", "nulls"}
    ascending = order.get("ascending", ascending)
    # Nulls count as the least values unless told otherwise: first when ascending, so they win, and last when descending.
    nulls = order.get("nulls", "first" if ascending else "last")
    if unknown or "col" not in order or not isinstance(ascending, bool) or nulls not in ("first", "last"):
        raise ValueError(f"an ordering has 'col', 'ascending' (true or false) and 'nulls' (first or last), not {dict(order)}")
    column = named_column(df, order["col"])
    return getattr(column, f"{'asc' if ascending else 'desc'}_nulls_{nulls}")()


def dedupe(
    df: DataFrame,
    key: str | Sequence[str] | None = None,
    order_by: Ordering | Sequence[Ordering] | None = None,
    ascending: bool = False,
    keep_ties: bool = False,
    audit: bool = False,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by`` values.

    * ``key`` defaults to the first column; it may be a list.  NULL keys form one group.
    * ``order_by`` may be a list; later columns break ties of earlier ones.
      Without it any one row per key is kept.
    * ``ascending=True`` keeps the least values instead.  A column can have a
      direction of its own and a place for nulls:
      ``{"col": "price", "ascending": True, "nulls": "last"}``, or a sort
      expression such as ``F.col("price").asc_nulls_last()``.
    * ``keep_ties=True`` keeps every row tied with the best (``rank`` instead of
      ``row_number``).
    * ``audit=True`` removes nothing: every row gets its position ``_rn`` within
      its key (ties numbered in any order) and ``keep_record`` = ``keep`` for
      position 1, else ``drop``, in place of columns of these names.

    A name is first looked for among the columns as it stands, so flattened
    names such as ``rooms.floors`` can be given plainly.

    A table without columns raises ``IndexError``; a table without rows gives no rows.
    """
    if not df.columns:
        raise IndexError("cannot deduplicate a table without columns")
    keys = _as_list(key) or [df.columns[0]]
    sort = [_sort_column(df, order, ascending) for order in _as_list(order_by)]

    if audit:
        numbered = number_rows(df, keys, sort, RANK_COL)
        return numbered.withColumn(
            AUDIT_COL, F.when(F.col(RANK_COL) == 1, F.lit("keep")).otherwise(F.lit("drop"))
        )
    if not sort:
        return df if keep_ties else df.dropDuplicates(keys)

    ranking, rank = F.rank() if keep_ties else F.row_number(), free_name(df, "_rank")
    window = Window.partitionBy(*[named_column(df, k) for k in keys]).orderBy(*sort)
    return df.withColumn(rank, ranking.over(window)).filter(F.col(rank) == 1).drop(rank)
