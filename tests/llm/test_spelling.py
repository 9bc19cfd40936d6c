import random
import re
from collections import Counter

import numpy as np
import pytest

from jobloom.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts, times=2):
    forms, rows = {}, {}
    for word, n in counts.items():
        found = [w for w in counts if near(word, w)]
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= times * n else None
        rows[word] = [n, len(found), forms[word], counts.get(forms[word])]
    for word, row in rows.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        row.append(root)
    return rows


@pytest.mark.parametrize("letters", [1 << 20, 1 << 10])
def test_variants_equal_plain_comparison(spark, monkeypatch, letters):
    monkeypatch.setattr(spelling, "_BLOCK_LETTERS", letters)
    rng = random.Random(5)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abeént", k=rng.randrange(1, 9)))
        for _ in range(8):
            counts[word] = rng.choice([3, 3, 6, 12, 50, 200])
            at = rng.randrange(len(word) + 1)
            word = rng.choice([word[:at] + rng.choice("abeté") + word[at:], word[:at] + word[at + 1 :], word[:at] + "z" + word[at + 1 :]]) or "a"
    counts |= {"q" * 9000: 3, "q" * 9001: 9, "q" * 8999 + "x": 5, "\U0001f600ab": 4, "ab": 8}
    df = spark.createDataFrame([(w, n, "") for w, n in counts.items()], "word string, n long, root string")
    found = {r["word"]: [r["n"], r["n_near"], r["form"], r["form_n"], r["root"]] for r in spelling.spelling_variants(df).collect()}
    assert found == plain(counts)


def test_no_pair_is_missed_between_tiles():
    rng = random.Random(6)
    words = list({"".join(rng.choices("abc", k=6)) for _ in range(300)})
    longer = list({"".join(rng.choices("abc", k=7)) for _ in range(200)})
    a, b = (np.frombuffer("".join(x).encode("utf-32-le"), np.uint32).reshape(len(x), -1) for x in (words, longer))
    assert set(zip(*near_indices(a, None))) == {(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if near(words[i], words[j])}
    assert set(zip(*near_indices(a, b))) == {(i, j) for i, x in enumerate(words) for j, y in enumerate(longer) if near(x, y)}


def near_indices(a, b):
    return [x.tolist() for x in spelling.near_pairs(a, b, tile=37)]


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Hello hello HELLO", "élan ÉLAN élans élans élans", "x1word2word3word", "a-b c", "long" * 50_000 + " ", "Straße straße straße"]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = {r["word"]: r["n"] for r in spelling.count_words(df, min_letters=4, min_count=2).collect()}
    assert found == {w: n for w, n in expected.items() if len(w) >= 4 and n >= 2}


def test_empty_table_and_missing_words(spark):
    df = spark.createDataFrame([(None, 3), ("alone", 3)], "word string, n long")
    assert [r.asDict() for r in spelling.spelling_variants(df).collect()] == [
        {"word": "alone", "n": 3, "n_near": 0, "form": None, "form_n": None, "root": "alone"}
    ]
    assert spelling.spelling_variants(df.where("false")).isEmpty()
