# All personal data here is made up for the tests.
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm import pii


def plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        check = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 13 <= len(digits) <= 19 and check % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from([*"ab@.-+ ()%\n0159", "4111111111111111", "a@b.c", "1.2.3.4", "+1 (988) 555-2485", "256", "é"]), max_size=25).map("".join))
def test_patterns_equal_plain_expressions(text):
    assert pii.pattern_spans(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    assert pii.pattern_spans("1" * 200_000 + "a" * 200_000 + "@") == []


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="a 1@", max_size=300), st.integers(0, 200))
def test_windows_cover_every_trigger(text, gap):
    text = text + "x" * gap + text
    covered = {i for s in pii.reading_windows(text) for i in range(s, s + pii.WINDOW)}
    assert all(i in covered for i, c in enumerate(text) if c in "1@")


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    tagger = pii.new_tagger(3, rng)
    codes, tags = rng.integers(0, 10, (2, 6)), rng.integers(0, pii._TAGS, (2, 6))
    _, gradients = tagger.gradients(codes, tags)
    for name, g in gradients.items():
        place = np.unravel_index(np.abs(g).argmax(), g.shape)
        values = []
        for change in (1e-5, -2e-5):
            tagger.weights[name][place] += change
            values.append(tagger.gradients(codes, tags)[0])
        tagger.weights[name][place] += 1e-5
        assert (values[0] - values[1]) / 2e-5 == pytest.approx(g[place], rel=1e-4)


def row(i):
    digits = f"{4_111_000_000_000 + i * 7_919_317:013d}"
    card = next(digits + f"{k:03d}" for k in range(10) if pii.passes_luhn(digits + f"{k:03d}"))
    values = (f"ab{i}.c@mail{i % 9}.example.com", f"{i % 250}.{i * 7 % 250}.3.{i % 99}", card, f"+1 ({200 + i}) 555-{1000 + i}")
    return f"some plain words here {values[i % 4]} and others there, version {i}", values[i % 4]


def test_held_out_irregular_forms_are_added(spark):
    texts = [(i, row(i)[0]) for i in range(400)]
    df = spark.createDataFrame(texts + [(None, None), (900, "")], "doc_id long, text string")
    tagger = pii.train_tagger(pii.labelled_windows(df.where("doc_id < 300")))
    hidden = [pii.irregular(t[:64], pii.pattern_spans(t[:64])) for i, t in texts[300:] if i % 4 in (2, 3)]
    hidden = [h for h in hidden if h]
    found = pii.added_spans(tagger, [t for t, _ in hidden], [[] for _ in hidden])
    assert sum(a == b for a, (_, b) in zip(found, hidden)) >= 0.7 * len(hidden) > 10
    out = pii.find_personal_data(df, tagger).collect()
    assert all([(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["regular"]] == plain_spans(r["text"] or "") for r in out)
    assert sum(not s["regular"] for r in out for s in r["spans"]) <= 4
    assert pii.train_tagger([]) is None and pii.find_personal_data(df.where("false"), None).isEmpty()
