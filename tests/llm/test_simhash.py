import random
import re

import pytest
import xxhash

from jobloom.llm import simhash


def plain_fingerprint(text, shingle_words=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_distance):
    ids = sorted(prints)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= max_distance and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


TEXTS = [None, "", " \n", "One", "one", "ÉÀ Straße x y", "a b c d", "a b c d e f", "A  b\tC\nd e F", "x " * 5000]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_equals_plain_version(text):
    assert simhash.fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(25)]
    for base in texts[:6]:
        for _ in range(8):
            copy = base.split()
            copy[rng.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    texts += TEXTS
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["id"]: r for r in simhash.simhash_groups(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = plain_components(prints, 4)
    assert {i: r["component"] for i, r in got.items()} == expected
    assert len(set(expected.values())) < len(texts) - 10


def test_large_groups_are_compared_piece_by_piece(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE_ROWS", 16)
    rng = random.Random(5)
    centre = rng.getrandbits(62)
    values = {centre ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for _ in range(150)}
    values |= {rng.getrandbits(62) for _ in range(100)}
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r["a"], r["b"]) for r in simhash.close_fingerprints(df, 4, 6).collect()]
    root = {v: v for v in values}
    for _ in range(20):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    expected = plain_components({v: v for v in values}, 4)
    assert root == expected


def test_one_row_stays_of_each_group(spark):
    rows = [(3, "a b c d e"), (1, "A b c d e"), (1, "A b c d e"), (None, "a b c d e"), (4, None), (2, ""), (7, "other words in here")]
    df = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, fingerprint string")
    kept = simhash.keep_one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 7]
    assert simhash.keep_one_per_group(df.where("false")).isEmpty()
