"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Fixed patterns find the regular forms.  A character-level bidirectional LSTM
with CRF transitions, trained here on labelled spans, adds forms that the
patterns miss.  It reads overlapping windows, whose results are joined into one
labelling of the text before spans are taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.rows import add_text_columns, quoted

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match takes whole runs of digits, so none starts behind a digit; saying so keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW, OVERLAP = 64, 32
#: Every span of these kinds has a digit or an at sign; text far from any needs no reading.
_TRIGGER = re.compile(r"[0-9@](?:[^0-9@]{0,24}[0-9@])*")
_CHARACTERS = "\0 \n0@.-+()_%,:;=/\"'"
_TAGS = 1 + 2 * len(KINDS)


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the regular forms, by kind as listed, then by start; kinds may overlap."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(free, at + 1))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def reading_windows(text: str) -> Iterator[int]:
    """Starts of overlapping windows that cover everything near a digit or at sign."""
    covered = 0
    for m in _TRIGGER.finditer(text):
        start = max(0, m.start() - OVERLAP, covered - OVERLAP)
        while start < m.end() and (start == 0 or start + OVERLAP >= covered):
            yield start
            covered = start + WINDOW
            if covered >= m.end() + OVERLAP // 2:
                break
            start += WINDOW - OVERLAP


def _codes(text: str) -> np.ndarray:
    """Character classes: digits, letters by case, and single punctuation marks."""
    padded = text[:WINDOW].ljust(WINDOW, "\0")
    return np.array([_code(c) for c in padded])


def _code(c: str) -> int:
    if "0" <= c <= "9":
        return 3
    place = _CHARACTERS.find(c)
    return place if place >= 0 else len(_CHARACTERS) + (0 if c.islower() else 1 if c.isupper() else 2)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class SpanTagger:
    """BiLSTM-CRF weights: for each direction input, recurrent and bias; then output and transitions."""

    weights: dict[str, np.ndarray]

    def _read(self, codes: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        w, u, b = (self.weights[f"{side}_{n}"] for n in ("in", "rec", "bias"))
        hidden = u.shape[0]
        h = c = np.zeros((len(codes), hidden))
        outputs, steps = np.empty((*codes.shape, hidden)), []
        for t in range(codes.shape[1]):
            z = w[codes[:, t]] + h @ u + b
            i, f, o = np.split(_sigmoid(z[:, : 3 * hidden]), 3, axis=1)
            g = np.tanh(z[:, 3 * hidden :])
            new = f * c + i * g
            steps.append((h, c, i, f, o, g, np.tanh(new)))
            c, h = new, o * steps[-1][-1]
            outputs[:, t] = h
        return outputs, steps

    def emissions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        ahead, a = self._read(codes, "ahead")
        back, b = self._read(codes[:, ::-1], "back")
        both = np.concatenate([ahead, back[:, ::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"], both, (a, b)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        scores, moves = self.emissions(codes)[0], self.weights["moves"]
        best, origins = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + moves
            origins.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for origin in reversed(origins):
            tags.append(origin[np.arange(len(codes)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of ``tags``, and its gradient by weight."""
        scores, both, (ahead, back) = self.emissions(codes)
        moves, (n, length, _) = self.weights["moves"], scores.shape
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[:, 0] = scores[:, 0]
        for t in range(1, length):
            alpha[:, t] = scores[:, t] + _log_sum(alpha[:, t - 1][:, :, None] + moves, 1)
            back_t = length - 1 - t
            beta[:, back_t] = _log_sum(moves + (scores[:, back_t + 1] + beta[:, back_t + 1])[:, None, :], 2)
        total = _log_sum(alpha[:, -1], 1)
        d_scores = np.exp(alpha + beta - total[:, None, None])
        pairs = alpha[:, :-1, :, None] + moves + (scores + beta)[:, 1:, None, :] - total[:, None, None, None]
        d_moves = np.exp(pairs).sum(axis=(0, 1))
        rows, places = np.arange(n)[:, None], np.arange(length)
        gold = scores[rows, places, tags].sum() + moves[tags[:, :-1], tags[:, 1:]].sum()
        d_scores[rows, places, tags] -= 1
        np.subtract.at(d_moves, (tags[:, :-1], tags[:, 1:]), 1)
        found = {"moves": d_moves, "out": np.einsum("nth,ntk->hk", both, d_scores), "out_bias": d_scores.sum(axis=(0, 1))}
        d_both = d_scores @ self.weights["out"].T
        hidden = d_both.shape[2] // 2
        found |= self._read_back(codes, ahead, d_both[:, :, :hidden], "ahead")
        found |= self._read_back(codes[:, ::-1], back, d_both[:, ::-1, hidden:], "back")
        return float(total.sum() - gold) / n, {name: g / n for name, g in found.items()}

    def _read_back(self, codes: np.ndarray, steps: list, d_outputs: np.ndarray, side: str) -> dict[str, np.ndarray]:
        w, u = self.weights[f"{side}_in"], self.weights[f"{side}_rec"]
        d_w, d_u, d_b = np.zeros_like(w), np.zeros_like(u), np.zeros(w.shape[1])
        d_h = d_c = np.zeros_like(steps[0][0])
        for t in range(codes.shape[1] - 1, -1, -1):
            h, c, i, f, o, g, squashed = steps[t]
            d_h = d_h + d_outputs[:, t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_z = np.concatenate(
                [d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=1
            )
            np.add.at(d_w, codes[:, t], d_z)
            d_u += h.T @ d_z
            d_b += d_z.sum(axis=0)
            d_h, d_c = d_z @ u.T, d_c * f
        return {f"{side}_in": d_w, f"{side}_rec": d_u, f"{side}_bias": d_b}


def new_tagger(hidden: int, rng: np.random.Generator) -> SpanTagger:
    classes = len(_CHARACTERS) + 3
    weights = {"out": rng.normal(0, 0.3, (2 * hidden, _TAGS)), "out_bias": np.zeros(_TAGS), "moves": np.zeros((_TAGS, _TAGS))}
    for side in ("ahead", "back"):
        weights[f"{side}_in"] = rng.normal(0, 0.3, (classes, 4 * hidden))
        weights[f"{side}_rec"] = rng.normal(0, 0.3, (hidden, 4 * hidden))
        weights[f"{side}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
    return SpanTagger(weights)


def tag_codes(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside of spans; for each kind one tag for the first character and one for the rest."""
    tags = np.zeros(length, dtype=int)
    for kind, start, end in reversed(spans):
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start : start + 1] -= 1
    return tags


def train_tagger(examples: list[tuple[str, list[Span]]], hidden: int = 16, epochs: int = 12, seed: int = 0) -> SpanTagger | None:
    """Fit a tagger to labelled windows by Adam; None without examples."""
    if not examples:
        return None
    rng = np.random.default_rng(seed)
    codes = np.stack([_codes(text) for text, _ in examples])
    tags = np.stack([tag_codes(WINDOW, spans)[:WINDOW] for _, spans in examples])
    tagger = new_tagger(hidden, rng)
    first, second, step = {}, {}, 0
    for epoch in range(epochs):
        order = rng.permutation(len(codes))
        for begin in range(0, len(order), 64):
            chosen, step = order[begin : begin + 64], step + 1
            _, gradients = tagger.gradients(codes[chosen], tags[chosen])
            for name, g in gradients.items():
                first[name] = 0.9 * first.get(name, 0) + 0.1 * g
                second[name] = 0.99 * second.get(name, 0) + 0.01 * g**2
                rate = 0.02 * (1 - epoch / epochs) / (1 - 0.9**step)
                tagger.weights[name] -= rate * first[name] / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
    return tagger


def irregular(text: str, spans: list[Span]) -> tuple[str, list[Span]] | None:
    """The same window with its one span written in a form that the patterns miss."""
    if len(spans) != 1:
        return None
    kind, start, end = spans[0]
    old = text[start:end]
    new = {
        "email": old.replace("@", " @ "), "ip": old, "phone": re.sub(r"[()]", "", old.removeprefix("+")),
        "card": ".".join(re.findall(".{1,4}", re.sub("[ -]", "", old))),
    }[kind]
    return (text[:start] + new + text[end:])[:WINDOW], [(kind, start, min(WINDOW, start + len(new)))]


def labelled_windows(df: DataFrame, text_col: str = "text", most: int = 2000) -> list[tuple[str, list[Span]]]:
    """At most ``most`` windows of ``df`` with the spans in them, those of smallest hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text[s : s + WINDOW] for text in batch.column(0).to_pylist() for s in reading_windows(text)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["window"])

    texts = df.select(F.col(quoted(text_col)).alias("text")).where(F.col("text").rlike("[0-9@]"))
    rows = texts.mapInArrow(cut, "window string").orderBy(F.xxhash64("window"), "window").limit(most).collect()
    found = []
    for window in dict.fromkeys(row["window"] for row in rows):
        spans = pattern_spans(window)
        found.append((window, spans))
        other = irregular(window, spans)
        if other:
            found.append(other)
    return found


def added_spans(tagger: SpanTagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Spans that the tagger finds in each whole text, clear of the ``known`` ones."""
    places = [(number, start) for number, text in enumerate(texts) for start in reading_windows(text)]
    tags = [{} for _ in texts]
    for begin in range(0, len(places), 1024):
        part = places[begin : begin + 1024]
        for (number, start), found in zip(part, tagger.decode(np.stack([_codes(texts[n][s : s + WINDOW]) for n, s in part]))):
            for offset in np.flatnonzero(found).tolist():
                # Of two windows over a character, the one with more text on both sides decides.
                room = min(offset, WINDOW - 1 - offset) if start else WINDOW - 1 - offset
                if room >= tags[number].get(start + offset, (-1, 0))[0]:
                    tags[number][start + offset] = (room, int(found[offset]))
    results = []
    for text, own, spans in zip(texts, tags, known):
        taken = sorted((start, end) for _, start, end in spans)
        found, position = [], None
        for at in sorted(own):
            tag = own[at][1]
            kind = KINDS[(tag - 1) // 2]
            if found and at == position and tag % 2 == 0 and found[-1][0] == kind:
                found[-1] = (kind, found[-1][1], at + 1)
            elif tag % 2:
                found.append((kind, at, at + 1))
            position = at + 1
        clear = [s for s in found if not any(a < s[2] and s[1] < b for a, b in taken)]
        results.append([s for s in clear if _plausible(s[0], text[s[1] : s[2]])])
    return results


def _plausible(kind: str, value: str) -> bool:
    """Whether a value has what every value of its kind has, however it is written."""
    digits = re.sub("[^0-9]", "", value)
    if kind == "email":
        return "@" in value and "." in value
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 if kind == "phone" else value.count(".") == 3


def find_personal_data(df: DataFrame, tagger: SpanTagger | None, text_col: str = "text", name: str = "spans") -> DataFrame:
    """``df`` with ``spans``, the personal data in each whole text.

    An element has kind, start, end (code points, end exclusive) and
    ``regular``, true if a fixed pattern found it; order is by kind, then start.
    Null and empty texts have none.  Without a tagger only patterns count.
    """
    kind = "array<struct<kind:string,start:int,end:int,regular:boolean>>"

    def find(texts: list[str | None]) -> Iterator[tuple]:
        texts = [text or "" for text in texts]
        regular = [pattern_spans(text) for text in texts]
        added = added_spans(tagger, texts, regular) if tagger else [[] for _ in texts]
        for own, more in zip(regular, added):
            spans = [(*s, True) for s in own] + [(*s, False) for s in more]
            spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
            yield ([dict(zip(("kind", "start", "end", "regular"), s)) for s in spans],)

    return add_text_columns(df, text_col, f"{quoted(name)} {kind}", lambda: find)
