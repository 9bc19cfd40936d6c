"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A fingerprint has 64 bits.  Cut into ``blocks`` blocks, two fingerprints that
differ in at most d bits agree in at least ``blocks - d`` of them.  So rows are
keyed by every choice of that many blocks, only rows sharing a key are compared,
and no close pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.components import connected_components, durable
from jobloom.llm.rows import add_text_columns, free_name, quoted

#: Rows compared in one piece; larger groups of a key are cut and compared piece by piece.
PIECE_ROWS = 1024
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of ``text`` as a signed integer.

    ASCII letters are lower-cased and words are runs of anything but ASCII
    white space.  Every shingle of ``shingle_words`` words votes with its XXH64
    hash (seed 42), repeats included; a text with fewer words is one shingle,
    one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(shingle, 42) for shingle in shingles], dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def add_fingerprints(df: DataFrame, text_col: str = "text", shingle_words: int = 4, name: str = "fingerprint") -> DataFrame:
    """``df`` with the SimHash of each whole text as a ``long`` column."""
    return add_text_columns(
        df, text_col, f"{quoted(name)} long", lambda: lambda texts: ((fingerprint(t, shingle_words),) for t in texts)
    )


def _block_masks(blocks: int, shared: int) -> list[int]:
    """For every choice of ``shared`` blocks, the mask of their bits as a signed integer."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    single = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(single, shared)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _tree_links(group: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all rows connected by close pairs within each run of equal ``group``.

    Row i is compared with row i+1, then i+2 and so on while both are in the
    same run.  Returned are a row and a row it is connected to: one link for
    each row at most, however many close pairs there are.
    """
    label = np.arange(len(group))
    left, shift = label, 0
    while True:
        shift += 1
        left = left[left + shift < len(group)]
        left = left[group[left] == group[left + shift]]
        if not left.size:
            break
        a = left[np.bitwise_count(prints[left] ^ prints[left + shift]) <= max_distance]
        b = a + shift
        while a.size:
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            np.minimum.at(label, high, low)
            while (label != label[label]).any():
                label = label[label]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
    moved = np.flatnonzero(label != np.arange(len(group)))
    return moved, label[moved]


def close_fingerprints(prints: DataFrame, max_distance: int, blocks: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one ``long`` column of distinct values.  The links connect
    what the close pairs connect, but number at most one for each row and key.
    A key shared by very many rows is cut into pieces; every two pieces meet in
    a task of their own.
    """
    (column,) = prints.columns
    masks = _block_masks(blocks, blocks - max_distance)
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col(column).bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    keyed = prints.select(F.col(column).alias("print"), F.inline(keys))
    sizes = keyed.groupBy("choice", "bits").count().where("count > 1")
    pieces = F.ceil(F.col("count") / PIECE_ROWS).cast("int")
    met = (
        keyed.join(sizes, ["choice", "bits"])
        .withColumn("pieces", pieces)
        .withColumn("piece", F.pmod(F.xxhash64("print"), "pieces").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select("choice", "bits", F.least("piece", "other").alias("p"), F.greatest("piece", "other").alias("q"), "print")
    )
    group = ["choice", "bits", "p", "q"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            columns = None if batch is None else [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if rest is not None:
                columns = rest if columns is None else [np.concatenate(x) for x in zip(rest, columns)]
            if columns is None or not len(columns[0]):
                continue
            new = np.zeros(len(columns[0]), dtype=bool)
            for c in columns[:-1]:
                new[1:] |= c[1:] != c[:-1]
            runs = np.cumsum(new)
            # The last run may go on in the next batch.
            end = len(runs) if batch is None else int(np.searchsorted(runs, runs[-1]))
            rest = [c[end:] for c in columns]
            values = columns[-1][:end]
            a, b = _tree_links(runs[:end], values.view(np.uint64), max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], names=["a", "b"])

    dealt = met.repartition(*group).sortWithinPartitions(*group)
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def simhash_groups(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
    blocks: int = 6,
) -> DataFrame:
    """``id``, ``text_hash``, ``fingerprint`` and ``component`` for every row of ``df``.

    Texts are linked when their fingerprints differ in at most ``max_distance``
    bits; ``component`` is the smallest id reachable through links, the row's
    own included.  ``text_hash`` tells rows of one id apart.  Null and empty
    texts have fingerprint 0 and are linked like any other; null ids are never
    the smallest, unless a group has no other.
    """
    if not 0 <= max_distance < blocks <= 64:
        raise ValueError("blocks must exceed max_distance, and be 64 at most")
    rows = df.select(
        F.col(quoted(id_col)).alias("id"),
        F.xxhash64(F.col(quoted(text_col))).alias("text_hash"),
        F.col(quoted(text_col)).alias("text"),
    )
    rows = durable(add_fingerprints(rows, "text", shingle_words).select("id", "text_hash", "fingerprint"))
    nodes = durable(rows.groupBy("fingerprint").agg(F.min("id").alias("first")))
    links = close_fingerprints(nodes.select("fingerprint"), max_distance, blocks)
    labels = connected_components(links).withColumnRenamed("node", "fingerprint")
    lowest = nodes.join(labels, "fingerprint").groupBy("root").agg(F.min("first").alias("lowest"))
    linked = labels.join(lowest, "root").select("fingerprint", "lowest")
    components = nodes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest", "first").alias("component")
    )
    return rows.join(components, "fingerprint").select("id", "text_hash", "fingerprint", "component")


def keep_one_per_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **parameters) -> DataFrame:
    """The rows of ``df`` with one row left of each group of near copies: that of smallest id.

    Of rows that share the smallest id, that of smallest text hash stays; of
    fully equal rows, any one.  Columns are those of ``df``.
    """
    groups = simhash_groups(df, id_col, text_col, **parameters)
    key = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    winners = groups.groupBy("component").agg(F.min(key).alias("w")).select("w.id", "w.text_hash")
    mark = free_name(df.columns, "_text_hash")
    rows = df.withColumn(mark, F.xxhash64(F.col(quoted(text_col))))
    chosen = rows.join(winners, rows[quoted(id_col)].eqNullSafe(winners["id"]) & (rows[mark] == winners["text_hash"]), "left_semi")
    return chosen.dropDuplicates([id_col, mark]).drop(mark)
