"""Fingerprints of documents as sums over their paragraphs.

Every paragraph is hashed into a vector of whole numbers, and a document's
fingerprint is the sum of these vectors modulo a power of two.  So the order of
paragraphs does not matter, and a paragraph is added to or taken from a
fingerprint without reading the rest of the document again.

A vector has two kinds of lanes.  The exact lanes are the SHA-384 hash of the
paragraph's bytes.  The likeness lanes sum a random sign for every different
pair of neighbouring words in it; products of such sums estimate how many pairs
two documents share.  Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.rows import quoted

LANE_BITS = 24
MODULUS = 1 << LANE_BITS
EXACT_LANES = 384 // LANE_BITS
LIKENESS_LANES = 128


def _exact_lanes(paragraphs: Column) -> Column:
    """The sums of the paragraphs' hashes, lane by lane."""
    digits = LANE_BITS // 4
    at = F.sequence(F.lit(1), F.lit(EXACT_LANES * digits), F.lit(digits))
    hashes = F.transform(paragraphs, lambda paragraph: F.sha2(paragraph, 384))
    lanes = F.transform(hashes, lambda hash: F.transform(at, lambda i: F.conv(F.substr(hash, i, F.lit(digits)), 16, 10).cast("long")))
    zeros = F.array_repeat(F.lit(0).cast("long"), EXACT_LANES)
    return F.aggregate(lanes, zeros, lambda sums, lane: F.zip_with(sums, lane, lambda a, b: (a + b) % MODULUS))


def _word_pairs(paragraphs: Column) -> Column:
    """Hashes of the different pairs of neighbouring words in each paragraph.

    Its last word has no neighbour and counts alone, so that a single word counts too.
    """
    words = F.transform(paragraphs, lambda paragraph: F.split(paragraph, " "))
    hashed = F.transform(words, lambda w: F.array_distinct(F.zip_with(w, F.slice(w, 2, F.size(w)), lambda word, following: F.xxhash64(word, following))))
    return F.flatten(hashed)


def fingerprint_documents(df: DataFrame, id_cols: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """``id_cols``, ``text_hash`` and ``fingerprint`` (an array of lanes) for every document of ``df``.

    Rows equal in ids and text are one document.  Paragraphs are what line feeds
    separate, words what single spaces separate.  Null texts count as empty;
    an empty text is one empty paragraph.  Ids may be null or repeated:
    ``text_hash``, the text's XXH64 hash, tells documents of one id apart.
    A table that is already partitioned by one of the ids is not shuffled.
    """
    keys = [f"id{i}" for i in range(len(id_cols))]
    text = F.coalesce(F.col(quoted(text_col)), F.lit(""))
    texts = df.select(*[F.col(quoted(c)).alias(key) for c, key in zip(id_cols, keys)], F.xxhash64(text).alias("text_hash"), F.split(text, "\n").alias("paragraphs"))
    # A generator keeps the optimiser from computing the lanes again for every word.
    exact = texts.select("*", F.explode(F.array(_exact_lanes(F.col("paragraphs")))).alias("exact"))
    exact_names = [f"exact{i}" for i in range(EXACT_LANES)]
    pairs = exact.select(
        *keys, "text_hash", *[F.get("exact", F.lit(i)).alias(name) for i, name in enumerate(exact_names)], F.posexplode(_word_pairs(F.col("paragraphs"))).alias("at", "pair")
    ).withColumn("other", F.xxhash64("pair"))
    # Two lanes are counted in one number; within a task, neither can outgrow its half.
    half, packed = LIKENESS_LANES // 4, {}
    for source in ("pair", "other"):
        packed |= {f"{source}{bit}": F.sum(F.shiftright(source, bit).bitwiseAND(F.lit((1 << 32) + 1))) for bit in range(half)}
    counted = pairs.groupBy(*keys, "text_hash", F.spark_partition_id().alias("task")).agg(
        F.count(F.when(F.col("at") == 0, 1)).alias("copies"),
        F.count("*").alias("n"),
        *[F.max(name).alias(name) for name in exact_names],
        *[ones.alias(name) for name, ones in packed.items()],
    )
    ones = [part for name in packed for part in (F.col(name).bitwiseAND(F.lit((1 << 32) - 1)), F.shiftright(name, 32))]
    sums = counted.groupBy(*keys, "text_hash").agg(
        F.sum("copies").alias("copies"), *[F.max(name).alias(name) for name in exact_names], *[F.sum(2 * lane - F.col("n")).alias(f"lane{i}") for i, lane in enumerate(ones)]
    )
    # Repeated rows have added the same signs again.
    lanes = [F.expr(f"pmod(lane{i} div copies, {MODULUS}L)") for i in range(LIKENESS_LANES)]
    return sums.select(*[F.col(key).alias(c) for c, key in zip(id_cols, keys)], "text_hash", F.array(*exact_names, *lanes).alias("fingerprint"))


def with_added(fingerprint: Column, added: Column) -> Column:
    """``fingerprint`` after the paragraphs of the fingerprint ``added`` joined the document."""
    return F.zip_with(fingerprint, added, lambda a, b: F.pmod(a + b, F.lit(MODULUS)))


def with_removed(fingerprint: Column, removed: Column) -> Column:
    """``fingerprint`` after the paragraphs of the fingerprint ``removed`` left the document."""
    return F.zip_with(fingerprint, removed, lambda a, b: F.pmod(a - b, F.lit(MODULUS)))


def fingerprint_text(fingerprint: Column) -> Column:
    """``fingerprint`` as hexadecimal digits, lane by lane."""
    return F.array_join(F.transform(fingerprint, lambda lane: F.lower(F.lpad(F.hex(lane), LANE_BITS // 4, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """How alike two documents are, 0 to 1, estimated from their fingerprints: shared word pairs as a part of all.

    Equal fingerprints give 1.  The estimate is off by about 0.09 for
    documents that share nothing, and by less the more they share.
    """

    def product(x: Column, y: Column) -> Column:
        def signed(lane: Column) -> Column:
            return F.when(lane >= MODULUS // 2, lane - MODULUS).otherwise(lane).cast("double")

        both = F.zip_with(F.slice(x, EXACT_LANES + 1, LIKENESS_LANES), F.slice(y, EXACT_LANES + 1, LIKENESS_LANES), lambda i, j: signed(i) * signed(j))
        return F.aggregate(both, F.lit(0.0), lambda total, value: total + value)

    size = product(a, a) + product(b, b)
    alike = F.when(size > 0, F.greatest(F.lit(0.0), 2 * product(a, b) / size)).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.least(F.lit(1.0), alike))
