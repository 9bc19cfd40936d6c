"""Manifests that prove which rows a dataset holds: a hash tree over the digests of its rows.

Rows are leaves, in order within their part (a language, a source).  Runs of
``fan_out`` digests are hashed into their parent until one digest is left for
each part, and the parts' digests in the same way into one root.  A node hashes
the hexadecimal text of its children, 64 characters or one SHA-256 block each,
so the hash's inner state before every child is just 32 bytes.  Nodes keep
these states: to see what a changed row does to the root, the state before its
place is resumed with the new digest and the siblings to its right; nothing on
its left is hashed again.

The tree is stored in packets of a few levels, each built by one task from at
most ``fan_out ** levels`` digests, however many rows a part has.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from jobloom.llm.rows import quoted

_PRIMES = [p for p in range(2, 312) if all(p % q for q in range(2, int(p**0.5) + 1))]
#: The constants of SHA-256: fractions of the square and cube roots of the first primes.
_START = np.array([int(p ** (1 / 2) % 1 * 2**32) for p in _PRIMES[:8]], dtype=np.uint32)
_ROUNDS = np.array([int(p ** (1 / 3) % 1 * 2**32) for p in _PRIMES], dtype=np.uint32)
#: The hexadecimal text of every 16-bit number, as one big-endian word.
_HEX = np.frombuffer("".join(f"{i:04x}" for i in range(1 << 16)).encode(), dtype=">u4").astype(np.uint32)


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row as hexadecimal text.

    Each value enters as its length in bytes, a colon and its text, a null as
    ``-``, so no two different rows are hashed alike.
    """
    texts = [(F.col(quoted(c)) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _turned(x: np.ndarray, *by: int) -> np.ndarray:
    first, *others = [(x >> np.uint32(n)) | (x << np.uint32(32 - n)) for n in by]
    for other in others:
        first ^= other
    return first


def absorb(states: np.ndarray, blocks: Sequence[np.ndarray]) -> np.ndarray:
    """The SHA-256 states, one in each column of ``states``, after one more block of 16 words each."""
    w = list(blocks)
    a, b, c, d, e, f, g, h = states
    for i, constant in enumerate(_ROUNDS):
        if i >= 16:
            old, late = w[i - 15], w[i - 2]
            w.append(w[i - 16] + w[i - 7] + (_turned(old, 7, 18) ^ (old >> np.uint32(3))) + (_turned(late, 17, 19) ^ (late >> np.uint32(10))))
        new = h + _turned(e, 6, 11, 25) + (g ^ (e & (f ^ g))) + (w[i] + constant)
        a, b, c, d, e, f, g, h = new + _turned(a, 2, 13, 22) + ((a & b) | (c & (a | b))), a, b, c, d + new, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h])


def _absorb_digests(states: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """``states`` after the hexadecimal text of ``digests`` (a row of 8 words for each state)."""
    return absorb(states, [_HEX[half] for word in digests.T for half in (word >> np.uint32(16), word & np.uint32(0xFFFF))])


def _finish(states: np.ndarray, children: np.ndarray) -> np.ndarray:
    """The digests of nodes that have taken in all their ``children``."""
    end = np.zeros((16, states.shape[1]), dtype=np.uint32)
    end[0], end[15] = 1 << 31, children * 512
    return absorb(states, end).T


class _Packet:
    """A few levels of the tree: digests of every level and the states its parents keep."""

    def __init__(self, leaves: np.ndarray, height: int | None, fan_out: int):
        """Hash ``leaves`` (rows of 8 words) ``height`` levels up, or until one digest is left."""
        self.digests, self.states, self.fan_out = [leaves], [], fan_out
        while len(self.digests[-1]) > 1 if height is None else len(self.states) < height:
            children, counts = self._children(len(self.states))
            kept = np.empty((len(counts), fan_out, 8), dtype=np.uint32)
            state = np.repeat(_START[:, None], len(counts), axis=1)
            for slot in range(fan_out):
                kept[:, slot] = state.T
                has = counts > slot
                state[:, has] = _absorb_digests(state[:, has], children[has, slot])
            self.states.append(kept)
            self.digests.append(_finish(state, counts))

    def _children(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        digests = self.digests[level]
        nodes = -(-len(digests) // self.fan_out)
        children = np.zeros((nodes * self.fan_out, 8), dtype=np.uint32)
        children[: len(digests)] = digests
        counts = np.full(nodes, self.fan_out)
        counts[-1] = len(digests) - (nodes - 1) * self.fan_out
        return children.reshape(nodes, self.fan_out, 8), counts

    def stored(self) -> tuple[bytes, bytes, bytes]:
        """Root, digests and states as bytes."""
        states = [s.reshape(-1, 8) for s in self.states]
        return tuple(_to_bytes(np.concatenate(rows)) if rows else b"" for rows in ([self.digests[-1]], self.digests, states))

    @classmethod
    def load(cls, size: int, digests: bytes, states: bytes, fan_out: int) -> _Packet:
        """The packet of ``size`` leaves that was ``stored`` as these bytes."""
        packet = cls(np.empty((0, 8), dtype=np.uint32), 0, fan_out)
        digest_rows, state_rows = _from_bytes(digests), _from_bytes(states).reshape(-1, fan_out, 8)
        packet.digests, digest_rows = [digest_rows[:size]], digest_rows[size:]
        while len(digest_rows):
            size = -(-size // fan_out)
            packet.digests.append(digest_rows[:size])
            packet.states.append(state_rows[:size])
            digest_rows, state_rows = digest_rows[size:], state_rows[size:]
        return packet

    def steps(self, at: np.ndarray) -> np.ndarray:
        """The way from the leaves ``at`` these places to the packet's root.

        One row of words for each leaf and level: the state before its slot, the
        slot, the number of children, and the children.
        """
        found = np.empty((len(at), len(self.states), 10 + 8 * self.fan_out), dtype=np.uint32)
        for level, kept in enumerate(self.states):
            children, counts = self._children(level)
            node, slot = np.divmod(at, self.fan_out)
            found[:, level, :8], found[:, level, 8], found[:, level, 9] = kept[node, slot], slot, counts[node]
            found[:, level, 10:] = children[node].reshape(len(at), -1)
            at = node
        return found


def _to_bytes(words: np.ndarray) -> bytes:
    return words.astype(">u4").tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=">u4").astype(np.uint32).reshape(-1, 8)


def _digest_rows(column: pa.ChunkedArray) -> np.ndarray:
    return _from_bytes(b"".join(column.to_pylist()))


def _fold(leaves: np.ndarray, steps: np.ndarray, fan_out: int) -> np.ndarray:
    """The digests at the end of ``steps`` if they begin with ``leaves``: resumed states and right siblings only."""
    for level in range(steps.shape[1]):
        step = steps[:, level]
        slot, counts, children = step[:, 8], step[:, 9], step[:, 10:].reshape(-1, fan_out, 8)
        state = _absorb_digests(np.ascontiguousarray(step[:, :8].T), leaves)
        for right in range(1, fan_out):
            rows = np.flatnonzero(slot + right < counts)
            if rows.size:
                state[:, rows] = _absorb_digests(state[:, rows], children[rows, slot[rows] + right])
        leaves = _finish(state, counts)
    return leaves


def _siblings(steps: np.ndarray, fan_out: int) -> pa.Array:
    """For every leaf the digests beside its way up, from below and from left to right, as one binary value."""
    slots = np.arange(fan_out)
    beside = (slots != steps[:, :, 8:9]) & (slots < steps[:, :, 9:10])
    data = _to_bytes(steps[:, :, 10:].reshape(*steps.shape[:2], fan_out, 8)[beside])
    ends = np.concatenate([[0], np.cumsum(beside.sum(axis=(1, 2)) * 32)])
    return pa.Array.from_buffers(pa.large_binary(), len(steps), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


@dataclass(frozen=True)
class Manifest:
    """A hash tree stored in the folder ``path``, of ``fan_out`` children a node and ``levels`` levels a packet."""

    path: str
    fan_out: int = 2
    levels: int = 12

    @property
    def span(self) -> int:
        """Digests in a full packet."""
        return self.fan_out**self.levels

    def write(self, rows: DataFrame, order_cols: Sequence[str], leaf_col: str = "leaf", part_col: str | None = None) -> None:
        """Build the tree over the hexadecimal digests in ``leaf_col`` of all ``rows``; ``path`` must be new.

        Rows go by ``part_col`` and then ``order_cols``, nulls first; a null
        part is a part like any other.  Rows tied in these go by digest, so
        repeated rows are leaves of their own and the root does not depend on
        the order they arrive in.  A part with one row has that row's digest
        as its root.  An empty table gives a manifest without rows or root.
        The manifest keeps all columns of ``rows``; leave out long texts.
        """
        columns = [F.col(quoted(c)) for c in rows.columns]
        part = F.struct(F.col(quoted(part_col)) if part_col else F.lit(0))
        order = F.struct(*[F.col(quoted(c)) for c in order_cols], F.col(quoted(leaf_col)))
        keyed = rows.select(F.struct(*columns).alias("row"), part.alias("part"), order.alias("order"), F.unhex(quoted(leaf_col)).alias("digest"))
        self._write_ordered(keyed, "rows")
        self._grow(self._ordered(rows.sparkSession, "rows"), "packets")
        subroots = self._roots(rows.sparkSession, "packets").select(
            F.struct("tree").alias("row"), F.struct(F.lit(0)).alias("part"), F.struct("tree").alias("order"), F.col("root").alias("digest")
        )
        self._write_ordered(subroots, "parts")
        self._grow(self._ordered(rows.sparkSession, "parts"), "top")

    def fold(self, spark: SparkSession, leaf_col: str | None = None) -> DataFrame:
        """All rows with ``subroot``, ``root``, ``proof`` and ``folded_root``, which replace columns of these names.

        ``folded_root`` is the root that the tree would have if only this row
        had the digest in ``leaf_col`` (a kept column; its own digest if null).
        ``proof`` holds the digests beside the row's way to the root, 32 bytes
        each, from below and from left to right.
        """
        whole = self._roots(spark, "top").select("tree", F.lit(b"").alias("way"), F.lit(b"").alias("subroot"), "root")
        ways = self._packet_children(self._with_ways(spark, "top", whole))
        parts = self._ordered(spark, "parts").select(F.col("row.tree").alias("tree"), F.col("position").alias("packet"), F.col("digest").alias("subroot"))
        packets = self._with_ways(spark, "packets", parts.join(ways.drop("tree", "subroot"), "packet").drop("packet"))
        rows, fan_out = self._ordered(spark, "rows"), self.fan_out
        received = F.col("digest") if leaf_col is None else F.coalesce(F.unhex(F.col("row")[leaf_col]), "digest")
        leaves = rows.select("tree", F.floor(F.col("position") / self.span).alias("packet"), "position", "row", received.alias("digest"))

        def fold(rows: pa.Table, found: pa.Table) -> pa.Table:
            (packet,) = found.to_pylist()
            at = rows["position"].to_numpy() - packet["packet"] * self.span
            steps = self._load(packet).steps(at)
            above = self._steps(packet["way"])
            steps = np.concatenate([steps, np.broadcast_to(above, (len(at), *above.shape[1:]))], axis=1)
            folded = _fold(_digest_rows(rows["digest"]), steps, fan_out)
            same = [pa.array([packet[name]] * len(at), pa.binary()) for name in ("subroot", "root")]
            new = pa.array([_to_bytes(digest) for digest in folded], pa.binary())
            return pa.table([rows["row"], *same, _siblings(steps, fan_out), new], names=names)

        names = ["row", "subroot", "root", "proof", "folded_root"]
        schema = StructType([rows.schema["row"], *[StructField(name, BinaryType()) for name in names[1:]]])
        together = leaves.groupBy("tree", "packet").cogroup(packets.groupBy("tree", "packet"))
        texts = [F.lower(F.hex(name)).alias(name) if name != "proof" else F.col(name) for name in names[1:]]
        kept = [F.col("row")[f.name].alias(f.name) for f in rows.schema["row"].dataType if f.name.lower() not in names[1:]]
        return together.applyInArrow(fold, schema).select(*kept, *texts)

    def _write_ordered(self, rows: DataFrame, name: str) -> None:
        """Write ``rows`` sorted by part and order, and how many of each part every range of them holds.

        Rows are sorted by range over all tasks, so a part of any size is spread.
        """
        spark, folder = rows.sparkSession, f"{self.path}/{name}"
        # Sorting by range reads its input twice, so the digests are computed before.
        rows.write.parquet(f"{folder}/unordered")
        ranged = spark.read.parquet(f"{folder}/unordered").repartitionByRange("part", "order").sortWithinPartitions("part", "order")
        ranged.drop("order").withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
        placed = spark.read.parquet(f"{folder}/ordered")
        runs = placed.groupBy("part", F.shiftright("place", 33).alias("run")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
        whole = Window.partitionBy("part")
        before = F.sum("n").over(whole.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
        runs = runs.select("part", "run", "first", F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("total"), before.alias("before"))
        runs.write.parquet(f"{folder}/runs")

    def _ordered(self, spark: SparkSession, name: str) -> DataFrame:
        """The ordered rows with ``tree``, a number for their part that ascends with it, ``position`` in it and its ``total`` rows."""
        placed = spark.read.parquet(f"{self.path}/{name}/ordered").withColumn("run", F.shiftright("place", 33))
        joined = placed.join(spark.read.parquet(f"{self.path}/{name}/runs"), ["part", "run"])
        return joined.select("row", "digest", "tree", (F.col("place") - F.col("first") + F.col("before")).alias("position"), "total")

    def _grow(self, nodes: DataFrame, name: str) -> None:
        """Write the packets above ``nodes``, stage by stage, until each tree has one root."""
        spark, span, fan_out, levels = nodes.sparkSession, self.span, self.fan_out, self.levels

        def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("position")
            total = rows["total"][0].as_py()
            packet = _Packet(_digest_rows(rows["digest"]), None if total <= span else levels, fan_out)
            values = [key[0].as_py(), key[1].as_py(), total, len(rows), *packet.stored()]
            return pa.table([pa.array([value]) for value in values], names=[f.name for f in schema])

        schema = StructType.fromDDL("tree long, packet long, total long, size long, root binary, digests binary, states binary")
        for stage in count():
            dealt = nodes.select("tree", F.floor(F.col("position") / span).alias("packet"), "position", "total", "digest")
            dealt.groupBy("tree", "packet").applyInArrow(pack, schema).write.parquet(f"{self.path}/{name}/stage={stage}")
            full = spark.read.parquet(f"{self.path}/{name}/stage={stage}").where(F.col("total") > span)
            if full.isEmpty():
                return
            total = F.ceil(F.col("total") / span)
            nodes = full.select("tree", F.col("packet").alias("position"), total.alias("total"), F.col("root").alias("digest"))

    def _roots(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{name}").where(F.col("total") <= self.span).select("tree", "root")

    def _with_ways(self, spark: SparkSession, name: str, ends: DataFrame) -> DataFrame:
        """The lowest packets with ``way``, the steps from their root to the end of the whole tree.

        ``ends`` has the way from each tree's root on, its ``subroot`` and the ``root``.
        """
        packets = spark.read.parquet(f"{self.path}/{name}")
        above = None
        for stage in range(packets.agg(F.max("stage")).first()[0] or 0, -1, -1):
            here = packets.where(F.col("stage") == stage).drop("root", "stage")
            found = here.where(F.col("total") <= self.span).join(ends, "tree")
            if above is not None:
                inner = here.where(F.col("total") > self.span).join(self._packet_children(above), ["tree", "packet"])
                found = found.unionByName(inner)
            above = found
        return above

    def _packet_children(self, packets: DataFrame) -> DataFrame:
        """The way from every leaf of ``packets``, itself the root of packet ``packet`` a stage below."""

        def open_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packet in batch.to_pylist():
                    steps = self._load(packet).steps(np.arange(packet["size"]))
                    for begin in range(0, packet["size"], 256):
                        ways = [step.tobytes() + packet["way"] for step in steps[begin : begin + 256]]
                        at = packet["packet"] * self.span + begin + np.arange(len(ways))
                        same = [pa.array([packet[name]] * len(ways), type) for name, type in (("tree", pa.int64()), ("subroot", pa.binary()), ("root", pa.binary()))]
                        yield pa.RecordBatch.from_arrays([same[0], pa.array(at), pa.array(ways, pa.binary()), *same[1:]], names=names)

        names = ["tree", "packet", "way", "subroot", "root"]
        return packets.mapInArrow(open_packets, "tree long, packet long, way binary, subroot binary, root binary")

    def _load(self, packet: dict) -> _Packet:
        return _Packet.load(packet["size"], packet["digests"], packet["states"], self.fan_out)

    def _steps(self, way: bytes) -> np.ndarray:
        width = 10 + 8 * self.fan_out
        return np.frombuffer(way, dtype=np.uint32).reshape(1, -1, width)
