"""Ordered running sums within groups that stay balanced when one group is huge.

A window ``PARTITION BY key ORDER BY ...`` sends every row of a key to one
task, so a key holding a third of the table stalls the whole stage.  Here the
rows are range-partitioned on (key, order) instead: a hot key is cut into
consecutive chunks that land in different tasks.  Each chunk computes its
local running sum with an ordinary window over (key, chunk); a small table of
per-chunk totals (one row per key and chunk) gives each chunk the sum of the
chunks before it, and one equi-join on (key, chunk) adds that offset.

Numbering rows (position within a key) is the running sum of 1.  With a
position, lag and lead become equi-joins on (key, position ± 1), which are
again balanced because the position is unique within the key.

Chunking costs a sampling pass, a checkpoint and further shuffles, which are
wasted on small groups.  So each call first measures the groups with one
aggregate over the key columns (partial counts per task, then a tiny final
step).  Only groups of more than ``max_group_rows`` rows (session setting
``jobloom.sequence.maxGroupRows``, default one million) are cut into chunks; all
others take a plain window, where a group of that size is a modest
single-task sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.operators.columns import named_column
from jobloom.session import scratch_root

_KEY = "_seq_key"
_CHUNK = "_seq_chunk"
_WEIGHT = "_seq_weight"
_LOCAL = "_seq_local"
_OFFSET = "_seq_offset"
_TOTAL = "_seq_total"
_LARGE = "_seq_large"
MAX_GROUP_ROWS_CONF = "jobloom.sequence.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000


def max_group_rows(spark) -> int:
    """The largest group a single window task may take (session setting)."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(DEFAULT_MAX_GROUP_ROWS)))


def large_groups(df: DataFrame, partition_by: Sequence[str], limit: int) -> DataFrame:
    """The keys of the groups of ``partition_by`` that have more than ``limit`` rows."""
    keys = [named_column(df, c).alias(f"{_LARGE}{i}") for i, c in enumerate(partition_by)]
    return df.groupBy(*keys).agg(F.count("*").alias("_group_rows")).filter(F.col("_group_rows") > limit).drop("_group_rows")


def groups_fit(df: DataFrame, partition_by: Sequence[str], limit: int) -> bool:
    """Whether every group of ``partition_by`` has at most ``limit`` rows."""
    return large_groups(df, partition_by, limit).limit(1).count() == 0


def by_group_size(
    df: DataFrame,
    partition_by: Sequence[str],
    build: Callable[[DataFrame, int], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """``build(rows, chunks)`` for the groups that fit one task, with ``chunks`` 0, and apart
    from them for the groups that do not, with the number of chunks to cut those into.

    Steps that follow each other on the same groups are best built together, so
    that the groups are measured and told apart once.  ``sized_by`` is as for
    :func:`running_sum`.
    """
    spark = df.sparkSession
    check, limit = df if sized_by is None else sized_by, max_group_rows(spark)
    if groups_fit(check, partition_by, limit):
        return build(df, 0)
    scratch_root(spark)
    # At most one key for every ``limit`` rows, so the keys are few enough for every task.
    large = F.broadcast(large_groups(check, partition_by, limit).checkpoint(eager=True))
    same = reduce(and_, [named_column(df, c).eqNullSafe(F.col(f"{_LARGE}{i}")) for i, c in enumerate(partition_by)], F.lit(True))
    fitting, others = df.join(large, same, "left_anti"), df.join(large, same, "left_semi")
    return build(fitting, 0).union(build(others, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def running_sum(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    out_col: str,
    weight: str | Column | None = None,
    chunks: int | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` (1 when omitted) over the rows of the same
    ``partition_by`` group up to and including the current row, in ``order_by`` order.

    Rows tied in ``order_by`` are numbered in an arbitrary order, as with
    ``row_number``; without any ``order_by``, all are tied.  Whole numbers sum
    to a long, other weights keep their kind.  NULL group keys form one group.  ``chunks`` forces the
    chunked plan with that many chunks, or the plain window if it is 0;
    otherwise the plan follows the size of each group, measured on ``sized_by``
    when given: a cheaper table with the same key columns whose groups are at
    least as large (typically the key column of the table ``df`` was derived from).
    """
    if chunks is None:
        return by_group_size(df, partition_by, lambda rows, n: running_sum(rows, partition_by, order_by, out_col, weight, n), sized_by)
    order = [named_column(df, c) for c in order_by]
    w = F.lit(1) if weight is None else named_column(df, weight)
    if not chunks:
        frame = Window.partitionBy(*[named_column(df, c) for c in partition_by]).orderBy(*(order or [F.lit(0)]))
        return df.withColumn(out_col, F.sum(w).over(frame.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # A struct key is never NULL itself, so NULL keys still match in the equi-join below.
    keyed = df.withColumn(_KEY, F.struct(*[named_column(df, c).alias(f"k{i}") for i, c in enumerate(partition_by)]))
    keyed = keyed.withColumn(_WEIGHT, w)
    # Range bounds come from sampling, and the sample depends on the order rows
    # arrive in, which is not fixed after a shuffle.  The chunked rows are
    # therefore materialised once (a reliable checkpoint in the cluster's
    # checkpoint folder), so the local sums and the chunk totals below read the
    # same chunks, and a lost executor never re-chunks part of the data.
    scratch_root(df.sparkSession)
    # Without an order, rows are numbered where they are: any chunks will do.
    ranged = keyed.repartitionByRange(chunks, F.col(_KEY), *order) if order else keyed
    chunked = ranged.withColumn(_CHUNK, F.spark_partition_id()).checkpoint(eager=True)
    local = chunked.withColumn(
        _LOCAL,
        F.sum(_WEIGHT).over(
            Window.partitionBy(_KEY, _CHUNK)
            .orderBy(*(order or [F.lit(0)]))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    offsets = (
        chunked.groupBy(_KEY, _CHUNK)
        .agg(F.sum(_WEIGHT).alias(_TOTAL))
        .select(
            _KEY,
            _CHUNK,
            F.coalesce(
                F.sum(_TOTAL).over(
                    Window.partitionBy(_KEY).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias(_OFFSET),
        )
    )
    return (
        local.join(offsets, [_KEY, _CHUNK])
        .withColumn(out_col, F.col(_LOCAL) + F.col(_OFFSET))
        .drop(_KEY, _CHUNK, _WEIGHT, _LOCAL, _OFFSET)
    )


def number_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    out_col: str,
    chunks: int | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col`` (int): the 1-based position of each row within its group, like
    ``row_number()``, computed without sending a whole group to one task."""
    numbered = running_sum(df, partition_by, order_by, out_col, None, chunks, sized_by)
    return numbered.withColumn(out_col, F.col(out_col).cast("int"))


def carry_forward(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    value_col: str,
    out_col: str,
    chunks: int | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``out_col``: the last value of ``value_col`` that is not NULL among the rows of the
    same ``partition_by`` group up to and including the current row, in ``order_by`` order.

    A group too large for one task is cut into chunks as in :func:`running_sum`;
    each chunk starts with the last value of the chunks before it.
    ``order_by`` must be a total order.
    """
    if chunks is None:
        return by_group_size(df, partition_by, lambda rows, n: carry_forward(rows, partition_by, order_by, value_col, out_col, n), sized_by)
    order, value = [named_column(df, c) for c in order_by], named_column(df, value_col)
    if not chunks:
        frame = Window.partitionBy(*[named_column(df, c) for c in partition_by]).orderBy(*order)
        return df.withColumn(out_col, F.last(value, ignorenulls=True).over(frame.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    keyed = df.withColumn(_KEY, F.struct(*[named_column(df, c).alias(f"k{i}") for i, c in enumerate(partition_by)]))
    scratch_root(df.sparkSession)
    # Written once, so that all of the following reads the same chunks.
    chunked = keyed.repartitionByRange(chunks, F.col(_KEY), *order).withColumn(_CHUNK, F.spark_partition_id()).checkpoint(eager=True)
    inside = Window.partitionBy(_KEY, _CHUNK).orderBy(*order)
    last = F.last(value, ignorenulls=True)
    local = chunked.withColumns({
        _LOCAL: last.over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        _TOTAL: last.over(inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    ends = local.groupBy(_KEY, _CHUNK).agg(F.first(_TOTAL).alias(_TOTAL))
    before = Window.partitionBy(_KEY).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(_KEY, _CHUNK, F.last(_TOTAL, ignorenulls=True).over(before).alias(_OFFSET))
    joined = local.join(carried, [_KEY, _CHUNK]).withColumn(out_col, F.coalesce(_LOCAL, _OFFSET))
    return joined.drop(_KEY, _CHUNK, _LOCAL, _TOTAL, _OFFSET)


def neighbour_values(
    numbered: DataFrame,
    partition_by: Sequence[str],
    position_col: str,
    value_cols: Sequence[str],
    offset: int,
    prefix: str,
) -> DataFrame:
    """Attach the ``value_cols`` of the row ``offset`` positions away within the same group
    (``-1`` is the previous row, like ``lag``; ``1`` the next, like ``lead``), as
    ``prefix + name``; NULL when there is no such row.  Positions must be unique
    within a group (number the rows in a total order), because ``numbered`` is
    read twice."""
    other = numbered.select(
        *[named_column(numbered, c).alias(f"_nb_{i}") for i, c in enumerate(partition_by)],
        (F.col(position_col) - F.lit(offset)).alias("_nb_pos"),
        *[named_column(numbered, c).alias(prefix + c) for c in value_cols],
    )
    cond = [numbered[c].eqNullSafe(other[f"_nb_{i}"]) for i, c in enumerate(partition_by)]
    cond.append(numbered[position_col] == other["_nb_pos"])
    joined = numbered.join(other, cond, "left")
    return joined.drop(*[f"_nb_{i}" for i in range(len(partition_by))], "_nb_pos")


def shifted_values(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    value_cols: Sequence[str],
    offset: int,
    prefix: str,
    chunks: int | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """``lag`` (``offset`` -1) or ``lead`` (+1) of ``value_cols`` within each group in
    ``order_by`` order, as ``prefix + name``.  ``order_by`` must be a total order.

    Small groups use the window functions directly; when a group is too large
    for one task, rows are numbered with :func:`number_rows` and the neighbour
    is found by an equi-join on (group, position).  ``chunks`` and ``sized_by``
    are as for :func:`running_sum`.
    """
    if chunks is None:
        return by_group_size(df, partition_by, lambda rows, n: shifted_values(rows, partition_by, order_by, value_cols, offset, prefix, n), sized_by)
    order = [named_column(df, c) for c in order_by]
    if not chunks:
        w = Window.partitionBy(*[named_column(df, c) for c in partition_by]).orderBy(*order)
        fn = F.lag if offset < 0 else F.lead
        out = df
        for c in value_cols:
            out = out.withColumn(prefix + c, fn(named_column(df, c), abs(offset)).over(w))
        return out
    numbered = number_rows(df, partition_by, order, "_shift_pos", chunks)
    return neighbour_values(numbered, partition_by, "_shift_pos", value_cols, offset, prefix).drop("_shift_pos")
