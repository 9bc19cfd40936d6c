"""Near-duplicate vectors by NN-descent.

A graph of near neighbours is improved round by round: whoever shares a
neighbour is compared, since a neighbour's neighbour is likely to be one too.
Links are the graph's edges at or above a cosine threshold.  A vector whose list
is full of links may have more, also with groups that no list leads to; it is
compared with its whole label block by block, and only the number of its links
and the groups that it reaches are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.llm.components import connected_components, durable
from jobloom.llm.rows import quoted

#: Vectors that meet in one comparison; larger meetings are cut into pieces.
MEETING_ROWS = 256
#: Vectors of each of the two sides of an exact comparison.
BLOCK_ROWS = 2048
#: Tasks that a large group's rows are dealt over when its size is looked up.
SALTS = 32
_FOUND = "node long, other long, cosine double"


def _vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """``df`` with only those rows whose vector has a direction: no null, NaN or infinity, not all zero."""
    vector = F.col(quoted(vector_col))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, list[int]]]:
    """Sorted batches as tables that end where a group of equal first ``keys`` columns ends, with the groups' bounds."""
    rest: list[pa.RecordBatch] = []
    for batch in _then_none(batches):
        parts = rest + ([] if batch is None else [batch])
        if not sum(part.num_rows for part in parts):
            continue
        table = pa.Table.from_batches(parts)
        columns = [table.column(i).to_numpy() for i in range(keys)]
        starts = np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)])
        end = table.num_rows if batch is None else int(starts[-1])
        rest = [] if batch is None else table.slice(end).combine_chunks().to_batches()
        if end:
            yield table.slice(0, end).combine_chunks(), [*starts[starts < end].tolist(), end]


def _then_none(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _directions(column: pa.ChunkedArray) -> Callable[[int, int], Iterator[tuple[np.ndarray, np.ndarray]]]:
    """A function that gives rows a to b by vector length, each time with a matrix of unit vectors."""
    values = pc.list_flatten(column).to_numpy().astype(np.float64)
    lengths = pc.list_value_length(column).to_numpy()
    offsets = np.r_[0, np.cumsum(lengths)]

    def between(a: int, b: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Vectors of different length have no angle between them.
        for length in set(lengths[a:b].tolist()):
            rows = a + np.flatnonzero(lengths[a:b] == length)
            matrix = values[offsets[rows][:, None] + np.arange(length)]
            # The largest component goes first, so that no square over- or underflows.
            matrix /= np.abs(matrix).max(axis=1, keepdims=True)
            yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    return between


def _meet(seats: DataFrame, wanted: int) -> DataFrame:
    """Compare all vectors that share ``place`` and return what improves a node's list.

    ``seats`` has place, node, worst and vector.  A node gets at most
    ``wanted`` others from one meeting, all closer than its ``worst`` so far.
    """
    sizes = seats.groupBy("place").count()
    piece = F.pmod(F.xxhash64("node", "place"), F.ceil(F.col("count") / MEETING_ROWS))
    dealt = seats.join(sizes, "place").select("place", piece.alias("piece"), "node", "worst", "vector")
    dealt = dealt.repartition("place", "piece").sortWithinPartitions("place", "piece")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _whole_groups(batches, 2):
            node, worst = (table.column(i).to_numpy() for i in (2, 3))
            directions = _directions(table.column(4))
            found = []
            for a, b in zip(bounds, bounds[1:]):
                if b - a < 2:
                    continue
                for rows, matrix in directions(a, b):
                    cosines = matrix @ matrix.T
                    cosines[node[rows][:, None] == node[rows]] = -2
                    cosines[cosines <= worst[rows][:, None]] = -2
                    most = min(wanted, len(rows))
                    best = np.argpartition(-cosines, most - 1, axis=1)[:, :most]
                    values = np.take_along_axis(cosines, best, axis=1)
                    i, j = np.nonzero(values > -2)
                    found.append((node[rows][i], node[rows][best[i, j]], values[i, j]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "other", "cosine"])

    return dealt.mapInArrow(compare, _FOUND)


def _roots_reached(close: np.ndarray, asking: np.ndarray, answering: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each two different roots, of a row and of a column, that a true value of ``close`` connects, once."""
    foreign = close & (asking[:, None] != answering)
    rows, columns = np.flatnonzero(foreign.any(axis=1)), np.flatnonzero(foreign.any(axis=0))
    if not len(rows):
        return asking[:0], answering[:0]
    rows, columns = rows[np.argsort(asking[rows])], columns[np.argsort(answering[columns])]
    own, own_starts = np.unique(asking[rows], return_index=True)
    other, other_starts = np.unique(answering[columns], return_index=True)
    met = np.logical_or.reduceat(foreign[np.ix_(rows, columns)], own_starts, axis=0)
    i, j = np.nonzero(np.logical_or.reduceat(met, other_starts, axis=1))
    return own[i], other[j]


def compare_fully(asked: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """``node``, ``linked`` and ``reached``: links of each asked node with the rows of its group, by full comparison.

    ``asked`` has group, node, root and vector; ``members`` also has copies, the
    rows that a vector stands for.  Both sides of a group are dealt into blocks,
    and every two blocks meet in a comparison of their own.  It returns, with
    ``reached`` null, how many rows each node links with there, and, with
    ``linked`` null, a row for each two different roots that links connect.
    """
    blocks = lambda df, name: df.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))
    # A group may hold most rows, so it is dealt over tasks before its size is looked up.
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))
    sizes = blocks(asked, "rows").join(blocks(members, "columns"), "group").withColumn("salt", salts)

    def dealt(df: DataFrame, own: str, other: str, copies: Column) -> DataFrame:
        every = F.sequence(F.lit(0).cast("long"), F.col(other) - 1)
        numbers = {own: F.pmod(F.hash("node"), F.col(own)), other: F.explode(every)}
        places = [numbers[name].alias(name) for name in ("rows", "columns")]
        salted = df.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS)))
        return salted.join(sizes, ["group", "salt"]).select("group", *places, "node", "root", copies.alias("copies"), "vector")

    # Asked nodes carry no copies, which tells them from members.
    seats = dealt(asked, "rows", "columns", F.lit(0).cast("long")).union(dealt(members, "columns", "rows", F.col("copies")))
    place = ["group", "rows", "columns"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _whole_groups(batches, 3):
            node, root, copies = (table.column(i).to_numpy() for i in (3, 4, 5))
            directions = _directions(table.column(6))
            for a, b in zip(bounds, bounds[1:]):
                for rows, matrix in directions(a, b):
                    own = copies[rows] == 0
                    asking, answering = node[rows[own]], node[rows[~own]]
                    close = (matrix[own] @ matrix[~own].T >= threshold) & (asking[:, None] != answering)
                    linked = close @ copies[rows[~own]]
                    yield pa.RecordBatch.from_arrays([pa.array(asking), pa.array(linked), pa.nulls(len(asking), pa.int64())], names=names)
                    one, other = _roots_reached(close, root[rows[own]], root[rows[~own]])
                    if len(one):
                        yield pa.RecordBatch.from_arrays([pa.array(one), pa.nulls(len(one), pa.int64()), pa.array(other)], names=names)

    names = ["node", "linked", "reached"]
    return seats.repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "node long, linked long, reached long")


def _counted(compared: DataFrame) -> DataFrame:
    return compared.where("linked IS NOT NULL").groupBy("node").agg(F.sum("linked").alias("linked"))


def neighbour_graph(
    nodes: DataFrame, threshold: float, neighbours: int = 12, tables: int = 6, rounds: int = 8, min_recall: float = 0.95
) -> DataFrame:
    """``node``, ``other``, ``cosine``, ``full``: near neighbours of every vector among those of its label.

    ``nodes`` has node, label and vector, all distinct.  The first graph comes
    from meetings of vectors on the same side of random planes.  A node is
    ``full`` if ``neighbours`` others reach ``threshold``: it may have more
    links than listed.  Rounds go on until hardly any other list gains links and
    an exact search for one node in a hundred confirms ``min_recall``.  If
    ``rounds`` are over before that, no list is trusted: every node is marked
    as full, so that its links are counted exactly.
    """
    count = max(1, nodes.count())
    bits = max(1, int(np.log2(count / 32 + 1)))
    length = nodes.select(F.max(F.size("vector"))).first()[0] or 1
    rng = np.random.default_rng(7)

    def sides(batches: Iterator[pa.RecordBatch], planes: np.ndarray = rng.normal(size=(length, tables * bits))) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v, dtype=float) for v in batch.column(1).to_pylist()]
            signs = np.array([v @ planes[: len(v)] > 0 for v in rows]).reshape(len(rows), tables, bits)
            codes = signs @ (1 << np.arange(bits)) + (np.arange(tables) << bits)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.tolist(), pa.list_(pa.int64()))], names=["node", "codes"])

    codes = nodes.select("node", "vector").mapInArrow(sides, "node long, codes array<long>")
    start = nodes.join(codes, "node").select(F.explode("codes").alias("code"), "node", "label", "vector")
    seats = start.select(F.xxhash64("label", "code").alias("place"), "node", F.lit(-1.5).alias("worst"), "vector")
    graph = _closest(_meet(seats, neighbours), threshold, neighbours)
    for _ in range(rounds):
        lists = graph.groupBy("node").agg(F.count_if("near").alias("held"), F.min(F.when(F.col("near"), F.col("cosine"))).alias("low"))
        worst = F.when(F.col("held") >= neighbours, F.col("low")).otherwise(-1.5)
        known = nodes.join(lists, "node", "left").select("node", worst.alias("worst"), "vector")
        # Everyone who has or is a neighbour of a node meets there.
        near = graph.select(F.col("node").alias("place"), F.col("other").alias("node"))
        seats = near.union(graph.select(F.col("other").alias("place"), "node")).union(graph.select("node", "node")).distinct()
        before = graph.select("node", "other", "cosine")
        graph = _closest(before.union(_meet(seats.join(known, "node"), neighbours)), threshold, neighbours)
        open_links = graph.where(~F.col("full") & (F.col("cosine") >= threshold))
        gained = open_links.join(before, ["node", "other"], "left_anti").count()
        if gained <= 0.001 * count and audit_recall(nodes, graph, threshold) >= min_recall:
            return graph.select("node", "other", "cosine", "full")
    # Each node's row for itself also covers those that never met another.
    itself = nodes.select("node", F.col("node").alias("other"), F.lit(-1.5).alias("cosine"))
    return graph.select("node", "other", "cosine").union(itself).withColumn("full", F.lit(True))


def _closest(found: DataFrame, threshold: float, wanted: int) -> DataFrame:
    """The ``wanted`` closest others of each node (``near``), and as many of its links at random.

    Within a crowd of close vectors, the closest alone could fall into separate
    circles; links at random hold the crowd together.
    """
    best = found.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    link = F.col("cosine") >= threshold
    ranked = best.select(
        "*",
        F.expr("row_number() OVER (PARTITION BY node ORDER BY cosine DESC, other)").alias("rank"),
        F.row_number().over(Window.partitionBy("node").orderBy(link.desc(), F.xxhash64("node", "other"))).alias("drawn"),
        F.count_if(link).over(Window.partitionBy("node")).alias("links"),
    )
    kept = ranked.where((F.col("rank") <= wanted) | (link & (F.col("drawn") <= wanted)))
    return durable(kept.select("node", "other", "cosine", (F.col("rank") <= wanted).alias("near"), (F.col("links") >= wanted).alias("full")))


def audit_recall(nodes: DataFrame, graph: DataFrame, threshold: float, share: float = 0.01) -> float:
    """The part of true links that ``graph`` has, for a ``share`` of all nodes, by comparison with their whole label.

    Nodes with a full list are left out, as their links are counted exactly later.
    """
    full = graph.where("full").select("node").distinct()
    drawn = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(1_000_000 * share)
    # Only counts are asked for, so all have one root.
    place = [F.xxhash64("label").alias("group"), "node", F.lit(0).cast("long").alias("root"), "vector"]
    asked = nodes.where(drawn).join(full, "node", "left_anti").select(*place)
    true = _counted(compare_fully(asked, nodes.select(*place, F.lit(1).cast("long").alias("copies")), threshold))
    listed = graph.where(F.col("cosine") >= threshold).groupBy("node").agg(F.count("*").alias("listed"))
    total, hits = true.join(listed, "node", "left").agg(F.sum("linked"), F.sum("listed")).first()
    return (hits or 0) / total if total else 1.0


def linked_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93, **settings
) -> DataFrame:
    """``id``, ``n_links`` and ``component`` for every row of ``df``.

    Rows are linked when their labels are equal and not null and their vectors'
    cosine, in double precision, is at least ``threshold``.  ``component`` is
    the smallest id reachable.  Vectors that are null, zero or hold null or
    non-finite values link with nothing.  Equal vectors are compared once and
    counted with all their rows.
    """
    id_, vector, label = (F.col(quoted(c)) for c in (id_col, vector_col, label_col))
    rows = durable(df.select(F.monotonically_increasing_id().alias("row"), id_.alias("id"), label.alias("label"), vector.alias("vector")))
    usable = _vectors(rows.where("label IS NOT NULL"), "vector")
    nodes = durable(
        usable.groupBy("label", "vector").agg(F.min("row").alias("node"), F.count("*").alias("copies"), F.min("id").alias("first"))
    )
    found = neighbour_graph(nodes.select("node", "label", "vector"), threshold, **settings)
    full, graph = found.where("full").select("node").distinct(), found.where(F.col("cosine") >= threshold)
    links = durable(graph.select("node", "other").union(graph.select("other", "node")).distinct())
    labels = durable(connected_components(links))
    listed = links.join(nodes.select(F.col("node").alias("other"), "copies"), "other").groupBy("node").agg(F.sum("copies").alias("listed"))
    # A full list may lack links with vectors that no list connects it with, so it is counted anew among its whole label.
    members = nodes.join(labels, "node", "left").select(
        F.xxhash64("label").alias("group"), "node", F.coalesce("root", "node").alias("root"), "vector", "copies"
    )
    asked = members.join(full, "node", "left_semi").drop("copies")
    compared = durable(compare_fully(asked, members, threshold))
    counts = listed.join(_counted(compared), "node", "full").select("node", F.coalesce("linked", "listed").alias("linked"))
    joined = connected_components(compared.where("reached IS NOT NULL").select("node", "reached"))
    joined = joined.select(F.col("node").alias("root"), F.col("root").alias("joined"))
    labels = durable(members.select("node", "root").join(joined, "root", "left").select("node", F.coalesce("joined", "root").alias("root")))
    lowest = labels.join(nodes.select("node", "first"), "node").groupBy("root").agg(F.min("first").alias("lowest"))
    result = durable(
        nodes.join(counts, "node", "left").join(labels.join(lowest, "root"), "node", "left").select(
            "label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("lowest", "first").alias("component"),
        )
    )
    return rows.join(result, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )
