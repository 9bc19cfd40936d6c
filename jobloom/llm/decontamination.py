"""Finding benchmark items inside training texts.

Benchmark items form an inverted index with BM25 weights.  Every passage of
every text is a query; block-max WAND retrieves all items above a score without
scoring the others, and what it finds is checked word by word.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.rows import add_text_columns, free_name, quoted

#: Scripts written without spaces, each character of which is read as a word: Thai to Lao, Burmese, Khmer, kana, ideographs.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
_UNSPACED_WORD = re.compile(f"[{UNSPACED}]")
#: Items of fewer words must stand in a text as they are, word after word.
SHORT_WORDS = 8
POSTINGS_PER_BLOCK = 64
NGRAM_WORDS = 5
#: Groups of items for which every passage gets a bound before it is searched.
ITEM_GROUPS = 32
#: Items that share an index; more are spread over several indexes, each a pass over the texts.
ITEMS_PER_INDEX = 20_000
_K1, _B = 1.2, 0.75


@dataclass(frozen=True)
class Item:
    """A benchmark item as words; ``answer`` holds the last of them.

    If the answer has a text of its own, it is ``apart`` and may stand elsewhere
    in a passage than right behind the question.
    """

    id: object
    question: tuple[str, ...]
    answer: tuple[str, ...]
    apart: bool = False

    @property
    def words(self) -> tuple[str, ...]:
        return self.question + self.answer

    def stands_in(self, passage: list[str]) -> bool:
        """Whether ``passage`` has the whole item, word after word."""
        parts = (self.question, self.answer) if self.apart else (self.words,)
        return all(part in _ngrams(passage, len(part)) for part in parts if part)


def read_item(item_id: object, text: str | None, answer: str | None = None) -> Item:
    """An item from its text; without a separate answer, the last fifth of the words stands for it."""
    words = tuple(WORD.findall((text or "").lower()))
    if answer is not None:
        return Item(item_id, words, tuple(WORD.findall(answer.lower())), apart=True)
    cut = len(words) - max(1, len(words) // 5) if words else 0
    return Item(item_id, words[:cut], words[cut:])


@dataclass
class Postings:
    """Items of one term in ascending order, with their weights and the largest weight of each block."""

    items: list[int] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    block_tops: list[float] = field(default_factory=list)
    top: float = 0.0

    def close(self) -> None:
        size = POSTINGS_PER_BLOCK
        self.block_tops = [max(self.weights[i : i + size]) for i in range(0, len(self.weights), size)]
        self.top = max(self.block_tops)


class LengthIndex:
    """The inverted index of items of up to ``words`` words.

    Weights are shares of an item's score for its own text, so a passage that
    holds all words of an item scores 1, whatever the item's length.
    """

    def __init__(self, words: int, items: list[Item], terms: dict[str, int], idf: np.ndarray, mean_words: float) -> None:
        self.words, self.items = words, items
        self.postings: dict[int, Postings] = defaultdict(Postings)
        for number, item in enumerate(items):
            counts = Counter(terms[w] for w in item.words)
            length = sum(counts.values())
            weights = {t: idf[t] * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * length / mean_words)) for t, n in counts.items()}
            whole = sum(weights.values())
            for term, weight in weights.items():
                self.postings[term].items.append(number)
                self.postings[term].weights.append(float(weight / whole))
        self.tops = np.zeros(len(terms) + 1)
        self.group_tops = np.zeros((len(terms), ITEM_GROUPS), np.float32)
        for term, postings in self.postings.items():
            postings.close()
            self.tops[term] = postings.top
            np.maximum.at(self.group_tops[term], np.array(postings.items) % ITEM_GROUPS, postings.weights)

    def search(self, terms: set[int], threshold: float) -> list[tuple[int, float]]:
        """All items whose score for a passage with ``terms`` reaches ``threshold``."""
        cursors = [[self.postings[t], 0] for t in terms if t in self.postings]
        found = []

        def advance(cursor: list, item: int) -> None:
            cursor[1] = bisect_left(cursor[0].items, item, cursor[1])

        while True:
            cursors = sorted((c for c in cursors if c[1] < len(c[0].items)), key=lambda c: c[0].items[c[1]])
            # The pivot is the first item that the terms up to it could lift to the threshold.
            bound, last = 0.0, -1
            for last, (postings, _) in enumerate(cursors):
                bound += postings.top
                if bound >= threshold:
                    break
            if bound < threshold:
                return found
            pivot = cursors[last][0].items[cursors[last][1]]
            while last + 1 < len(cursors) and cursors[last + 1][0].items[cursors[last + 1][1]] == pivot:
                last += 1
            block_bound, next_item = 0.0, math.inf
            for postings, at in cursors[: last + 1]:
                place = bisect_left(postings.items, pivot, at)
                if place < len(postings.items):
                    block = place // POSTINGS_PER_BLOCK
                    block_bound += postings.block_tops[block]
                    end = min((block + 1) * POSTINGS_PER_BLOCK, len(postings.items))
                    next_item = min(next_item, postings.items[end - 1] + 1)
            if last + 1 < len(cursors):
                next_item = min(next_item, cursors[last + 1][0].items[cursors[last + 1][1]])
            if block_bound < threshold - 1e-9:
                # No item of these blocks can reach it: go on behind the nearest block end.
                for cursor in cursors[: last + 1]:
                    advance(cursor, max(pivot + 1, next_item))
                continue
            for cursor in cursors[: last + 1]:
                advance(cursor, pivot)
            score = sum(p.weights[at] for p, at in cursors[: last + 1] if at < len(p.items) and p.items[at] == pivot)
            if score >= threshold - 1e-9:
                found.append((pivot, score))
            for cursor in cursors[: last + 1]:
                advance(cursor, pivot + 1)


def _ngrams(words: tuple[str, ...] | list[str], size: int) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def overlap(part: tuple[str, ...], passage: list[str]) -> float:
    """The share of the word sequences of ``part``, five words long at most, that ``passage`` has."""
    if not part:
        return 1.0
    own = _ngrams(part, min(NGRAM_WORDS, len(part)))
    return len(own & _ngrams(passage, min(NGRAM_WORDS, len(part)))) / len(own)


class BenchmarkIndex:
    """Indexes of items by length class, so that passages fit the items they are compared with."""

    def __init__(self, items: list[Item]) -> None:
        texts = [item.words for item in items]
        frequency = Counter(word for words in texts for word in set(words))
        self.terms = {word: i for i, word in enumerate(sorted(frequency))}
        counts = np.array([frequency[word] for word in self.terms], dtype=float)
        idf = np.log1p((len(items) - counts + 0.5) / (counts + 0.5))
        classes = defaultdict(list)
        for item, words in zip(items, texts):
            classes[SHORT_WORDS if len(words) < SHORT_WORDS else 1 << max(4, (len(words) - 1).bit_length())].append(item)
        mean = sum(map(len, texts)) / max(1, len(texts))
        self.by_length = [LengthIndex(words, own, self.terms, idf, mean) for words, own in sorted(classes.items())]

    def find(self, text: str | None, min_score: float, min_overlap: float) -> list[dict]:
        """Items that ``text`` contains, each once, with its best passage's figures."""
        words = WORD.findall(text.lower()) if text else []
        if not words:
            return []
        unknown = len(self.terms)
        get = self.terms.get
        terms = np.array([get(word, unknown) for word in words])
        found: dict[object, dict] = {}
        for index in self.by_length:
            # Passages are two item lengths long and overlap by one, so that
            # some passage holds all of an item, wherever it stands.
            step, short = index.words, index.words == SHORT_WORDS
            # A short item needs all its words; the rest is left to rounding.
            least = 0.999 if short else min_score
            listed = np.flatnonzero(index.tops[terms])
            if not listed.size:
                continue
            # Each term counts once in a half passage, for the most it gives any item of a group.
            halves, once = np.divmod(np.unique(listed // step * unknown + terms[listed]), unknown)
            firsts = np.flatnonzero(np.diff(halves, prepend=-1))
            bounds = np.zeros((len(terms) // step + 2, ITEM_GROUPS), np.float32)
            bounds[halves[firsts]] = np.add.reduceat(index.group_tops[once], firsts)
            reach = (bounds[:-1] + bounds[1:]).max(axis=1)
            for start in np.flatnonzero(reach >= least - 1e-5) * step:
                known = set(terms[start : start + 2 * step].tolist())
                known.discard(unknown)
                passage = None
                for number, score in index.search(known, least):
                    item = index.items[number]
                    passage = passage or words[start : start + 2 * step]
                    if short and not item.stands_in(passage):
                        continue
                    question, answer = overlap(item.question, passage), overlap(item.answer, passage)
                    if min(question, answer) >= min_overlap and score > found.get(item.id, {"score": 0})["score"]:
                        found[item.id] = {"item": item.id, "score": score, "question": question, "answer": answer}
        return list(found.values())


def find_benchmark_items(
    df: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
    min_score: float = 0.6,
    min_overlap: float = 0.5,
    min_item_words: int = 3,
    name: str = "leaks",
) -> DataFrame:
    """``df`` with ``leaks``, the benchmark items each whole text contains.

    An element has the item's id, its BM25 score as a share of the best
    possible, and the shares of question and answer found in the passage.  Items
    of fewer than eight words must stand there whole.  Those of fewer than
    ``min_item_words``, null ones included, could turn up in any text and are
    left out; a character of a script without spaces counts as half a word.
    Null and empty texts have no leaks.  A benchmark larger than one index
    should hold is spread over several.
    """
    columns = [F.col(quoted(item_col)).alias("id"), F.col(quoted(item_text_col)).alias("text")]
    columns.append(F.col(quoted(answer_col)).alias("answer") if answer_col else F.lit(None).cast("string").alias("answer"))
    items = benchmark.select(*columns).distinct()
    parts = max(1, math.ceil(items.count() / ITEMS_PER_INDEX))
    kind = f"array<struct<item:{benchmark.schema[item_col].dataType.simpleString()},score:double,question:double,answer:double>>"
    names = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        read = sorted((read_item(*row) for row in rows), key=lambda item: (str(item.id), item.question))
        read = [item for item in read if _length(item.words) >= min_item_words]
        names.append(name if part == 0 else free_name(df.columns, f"_{name}_{part}"))
        df = add_text_columns(df, text_col, f"{quoted(names[-1])} {kind}", _finder(read, min_score, min_overlap))
    if parts == 1:
        return df
    return df.withColumn(name, F.concat(*[F.col(quoted(n)) for n in names])).drop(*names[1:])


def _length(words: tuple[str, ...]) -> float:
    return sum(0.5 if _UNSPACED_WORD.match(word) else 1 for word in words)


def _finder(items: list[Item], min_score: float, min_overlap: float) -> Callable:
    def start():
        index = BenchmarkIndex(items)
        return lambda texts: ((index.find(text, min_score, min_overlap),) for text in texts)

    return start
