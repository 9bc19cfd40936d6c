import hashlib
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from jobloom.llm import fingerprints as fp


def prints(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r["fingerprint"] for r in fp.fingerprint_documents(df).collect()}


def plain(text):
    """The same sums, paragraph by paragraph."""
    lanes = [0] * (fp.EXACT_LANES + fp.LIKENESS_LANES)

    def hashed(data, seed=42):
        return xxhash.xxh64_intdigest(data, seed)

    for paragraph in (text or "").split("\n"):
        digest = hashlib.sha384(paragraph.encode()).hexdigest()
        for i in range(fp.EXACT_LANES):
            lanes[i] += int(digest[6 * i : 6 * i + 6], 16)
        words = paragraph.encode().split(b" ")
        pairs = {hashed(b, hashed(a)) for a, b in zip(words, words[1:])} | {hashed(words[-1])}
        for pair in pairs:
            values = (pair, hashed(pair.to_bytes(8, "little")))
            bits = [value >> bit & 1 for value in values for low in range(32) for bit in (low, low + 32)]
            for lane, bit in enumerate(bits):
                lanes[fp.EXACT_LANES + lane] += 2 * bit - 1
    return [lane % fp.MODULUS for lane in lanes]


def test_equals_plain_sums(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "\n", "é", "one two", "a\nb c\n\nc  d", "x" * 200_000, "a b\n" * 3000]
    texts += ["".join(rng.choices("ab \n", k=rng.randrange(60))) for _ in range(40)]
    found = prints(spark, texts)
    assert [found[i] for i in range(len(texts))] == [plain(t) for t in texts]


def test_order_insertion_and_deletion(spark):
    found = prints(spark, ["a b\nc\nd e f", "d e f\na b\nc", "a b\nc", "d e f", "a b\nc\nd e  f"])
    assert found[0] == found[1] != found[4]
    row = spark.createDataFrame([(found[2], found[3], found[0])], "a array<long>, b array<long>, whole array<long>")
    assert row.select(fp.with_added(F.col("a"), F.col("b")), fp.with_removed(F.col("whole"), F.col("b"))).first() == (found[0], found[2])
    assert row.select(fp.fingerprint_text(F.col("a"))).first()[0] == "".join(f"{lane:06x}" for lane in found[2])


def test_repeated_rows_null_ids_and_other_columns(spark):
    rows = [(1, "a b", 0), (1, "a b", 1), (1, "c", 2), (None, "a b", 3), (None, "a b", 4), (None, None, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, text_hash long")
    found = fp.fingerprint_documents(df).collect()
    assert Counter((r["doc_id"], tuple(r["fingerprint"])) for r in found) == Counter((i, tuple(plain(t))) for i, t in {(r[0], r[1]) for r in rows})
    assert fp.fingerprint_documents(df.where("false")).isEmpty()


def test_likeness_follows_shared_words(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(4000)]
    base = rng.choices(words, k=600)
    texts = [" ".join(base[: 600 - cut] + rng.choices(words, k=cut)) for cut in (0, 60, 200, 400, 600)] + ["", None]
    found = prints(spark, texts)
    df = spark.createDataFrame([(i, found[0], found[i]) for i in found] + [(9, found[5], found[6])], "i long, a array<long>, b array<long>")
    alike = {r[0]: r[1] for r in df.select("i", fp.likeness(F.col("a"), F.col("b"))).collect()}
    assert alike[0] == alike[9] == 1 and alike[5] < 0.2
    for i, share in enumerate((1, 0.9, 0.67, 0.33, 0)):
        assert alike[i] == pytest.approx(share, abs=0.25)
