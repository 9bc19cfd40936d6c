"""Words of a corpus grouped by spelling: those one edit apart, and the most used form of each.

Words are compared by how often each letter occurs in them.  For all words of
two blocks at once, one matrix product gives the squared distances of these
letter counts; a single inserted, deleted or replaced letter makes at most two.
Pairs that near are then compared letter by letter.

Words of one length and with equal numbers of letters out of two fixed sets form
a cell.  An edit changes each of these numbers by one at most, so a cell only
meets its neighbours.  Cells are cut into blocks of bounded size, and every two
blocks meet in a task of their own.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.components import durable
from jobloom.llm.rows import quoted

LETTERS = "A-Za-zÀ-ÿ"
#: Every other and every second pair of the letters of European languages, by frequency: they cut most words in half.
_SETS = ("eaishlcmfybkjq", "etinhrcuwgbvxq")
_SAME_LENGTH = [(0, 0, 0), (0, 0, 1), (0, 1, -1), (0, 1, 0), (0, 1, 1)]
_ONE_LONGER = [(1, a, b) for a, b in product((0, 1), repeat=2)]
#: Letters in a block, and the shortest length that words are counted with.
_BLOCK_LETTERS, _LEAST_LENGTH = 1 << 20, 128
_BINS = 32


def count_words(df: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3, letters: str = LETTERS) -> DataFrame:
    """``word`` and ``n``, how often it occurs, of all words of ``min_letters`` letters and ``min_count`` occurrences.

    Words are the longest runs of ``letters`` (the inside of a regular
    expression's brackets) in whole texts, with A to Z in lower case.  Null and
    empty texts have none.
    """
    text = F.translate(F.col(quoted(text_col)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = df.select(F.explode(F.regexp_extract_all(text, F.lit(f"[{letters}]{{{min_letters},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """Letters of each row of code points by bin; letters that share a bin can only bring words nearer."""
    rows = np.arange(len(codes))[:, None] * _BINS + codes % _BINS
    counts = np.bincount(rows.ravel(), minlength=len(codes) * _BINS).reshape(-1, _BINS)
    # Single precision holds the squares of up to 4,096 letters exactly.
    return counts.astype(np.float32 if codes.shape[1] < 4096 else np.float64)


def _same_from_start(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In each row, how many letters are equal before the first that differs."""
    equal = a == b
    return np.where(equal.all(axis=1), a.shape[1], equal.argmin(axis=1))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of code points in ``a`` becomes that of ``b``, as long or one longer, by one edit."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(axis=1) == 1
    return _same_from_start(a, b[:, :length]) + _same_from_start(a[:, ::-1], b[:, :0:-1]) >= length


def near_pairs(a: np.ndarray, b: np.ndarray | None, tile: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and of ``b`` that are one edit apart; within ``a`` alone, each pair once, if ``b`` is None."""
    other = a if b is None else b
    left, right = _letter_counts(a), _letter_counts(other)
    # One product gives the negative squared distance: 2ab - aa - bb.
    left = np.column_stack([left, (left * left).sum(axis=1), np.ones(len(left), left.dtype)])
    right = np.column_stack([2 * right, -np.ones(len(right), right.dtype), -(right * right).sum(axis=1)]).astype(left.dtype)
    found = [(np.empty(0, int), np.empty(0, int))]
    step = max(1, (1 << 22) // max(1, a.shape[1]))
    for i in range(0, len(a), tile):
        for j in range(i if b is None else 0, len(other), tile):
            near = np.flatnonzero(left[i : i + tile] @ right[j : j + tile].T >= -2)
            x, y = np.divmod(near, min(tile, len(other) - j))
            x, y = x + i, y + j
            if b is None:
                x, y = x[x < y], y[x < y]
            for k in range(0, len(x), step):
                close = one_edit_apart(a[x[k : k + step]], other[y[k : k + step]])
                found.append((x[k : k + step][close], y[k : k + step][close]))
    return tuple(np.concatenate(ends) for ends in zip(*found))


def _meet(rows: pa.Table) -> pa.Table:
    """For every word of two blocks with near words in them, how many there are and the most used of these."""
    words, counts = np.array(rows["word"].to_pylist(), dtype=object), rows["n"].to_numpy()
    second = rows["second"].to_numpy()
    blocks = [np.flatnonzero(~second), np.flatnonzero(second)]
    codes = [np.frombuffer("".join(words[at]).encode("utf-32-le"), dtype=np.uint32).reshape(len(at), -1) if len(at) else None for at in blocks]
    alone = bool(rows["alone"][0].as_py())
    if codes[0] is None or (codes[1] is None and not alone):
        return _FOUND.empty_table()
    x, y = near_pairs(codes[0], codes[1])
    x, y = blocks[0][x], blocks[0 if alone else 1][y]
    ranks = np.empty(len(words), dtype=int)
    by_use = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
    ranks[by_use] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, x, ranks[y])
    np.minimum.at(best, y, ranks[x])
    near = np.bincount(np.concatenate([x, y]), minlength=len(words))
    have = np.flatnonzero(near)
    form = np.array(by_use, dtype=int)[best[have]]
    return pa.table([pa.array(words[have], pa.string()), near[have], -counts[form], pa.array(words[form], pa.string())], schema=_FOUND)


_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("less", pa.int64()), ("near", pa.string())])


def _meetings(words: DataFrame) -> DataFrame:
    """``words`` copied to every meeting of their block with another: keys of the meeting, and which side they are on."""
    inside = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in _SETS]
    placed = words.select("word", "n", F.struct(F.length("word").alias("a"), inside[0].alias("b"), inside[1].alias("c")).alias("cell"))
    blocks = F.ceil(F.count("*") * F.greatest(F.col("cell.a"), F.lit(_LEAST_LENGTH)) / _BLOCK_LETTERS).cast("int")
    cells = durable(placed.groupBy("cell").agg(blocks.alias("blocks")))
    steps = F.array(*[F.struct(*[F.lit(i).alias(name) for i, name in zip(step, "abc")]) for step in _SAME_LENGTH + _ONE_LONGER])
    others = cells.select(F.col("cell").alias("other"), F.col("blocks").alias("other_blocks"))
    pairs = cells.withColumn("step", F.explode(steps)).withColumn("other", F.struct(*[(F.col(f"cell.{x}") + F.col(f"step.{x}")).alias(x) for x in "abc"]))
    pairs = pairs.join(others, "other").select("cell", "other", "blocks", "other_blocks")
    first = pairs.select("cell", "cell", "other", F.lit(False).alias("second"), "blocks", "other_blocks").toDF("mine", "cell", "other", "second", "own", "opposite")
    second = pairs.select("other", "cell", "other", F.lit(True).alias("second"), "other_blocks", "blocks").toDF("mine", "cell", "other", "second", "own", "opposite")
    dealt = (
        placed.withColumnRenamed("cell", "mine")
        .join(first.union(second), "mine")
        .withColumn("block", F.pmod(F.xxhash64("word"), "own").cast("int"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("opposite") - 1)))
    )
    same = F.col("cell") == F.col("other")
    # Blocks of one cell meet once, the lower as the first; a block meets itself on one side only.
    once = ~same | F.when(F.col("second"), F.col("met") < F.col("block")).otherwise(F.col("block") <= F.col("met"))
    low, high = F.when(F.col("second"), F.col("met")).otherwise(F.col("block")), F.when(F.col("second"), F.col("block")).otherwise(F.col("met"))
    return dealt.where(once).select("cell", "other", low.alias("low"), high.alias("high"), "second", (same & (low == high)).alias("alone"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``near`` and ``near_n`` for every word with near words in ``words``.

    ``words`` has distinct words and their counts ``n``.  Near words differ by
    one inserted, deleted or replaced code point; ``near`` is the one of
    greatest count, the first in code-point order of those.
    """
    met = _meetings(words).groupBy("cell", "other", "low", "high").applyInArrow(_meet, "word string, n_near long, less long, near string")
    found = met.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    return found.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def spelling_variants(words: DataFrame, times: float = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for every row of ``words``.

    ``words`` is as ``count_words`` gives it; rows without a word are left out.
    A word's ``form`` is its most used near word, if used at least ``times`` as
    often (more than once).  ``root`` is where following the forms ends: the
    word itself if it has none.
    """
    if times <= 1:
        raise ValueError("a form must be used more often than its variant, or forms could go in circles")
    words = durable(words.where("word IS NOT NULL").select("word", "n"))
    used = F.col("near_n") >= times * F.col("n")
    forms = durable(
        words.join(near_words(words), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(used, F.col("near")).alias("form"), F.when(used, F.col("near_n")).alias("form_n")
        )
    )
    # Each round doubles how many forms are followed; as counts grow at every step, there are few.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onwards = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = durable(roots.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
