import random

from jobloom.llm.line_dedup import remove_repeated_lines

PASSAGE = [f"This is line number {i} of a passage that many pages share, word for word." for i in range(12)]


def own(i, n):
    return [f"Page {i} says something of its own in line {k}, and nobody repeats it." for k in range(n)]


def run(spark, texts, **more):
    df = spark.createDataFrame([(i, t, "s") for i, t in texts], "doc_id long, text string, ranges string")
    out = remove_repeated_lines(df, removed_col="removed", **more)
    assert out.columns == [*df.columns, "removed"]
    return {r["doc_id"]: r for r in out.collect()}, out


def test_passage_stays_once_wherever_it_stands(spark):
    texts = [(i, "\n".join(own(i, i) + PASSAGE + own(i + 50, 5 - i))) for i in range(5)]
    rows, _ = run(spark, texts)
    assert rows[0]["text"] == texts[0][1] and rows[0]["removed"] == 0
    for i in range(1, 5):
        left = rows[i]["text"].split("\n")
        assert [line for line in left if line not in PASSAGE] == own(i, i) + own(i + 50, 5 - i)
        assert rows[i]["removed"] >= 8


def test_clean_and_odd_texts_stay(spark):
    texts = [
        (1, None), (2, ""), (3, "\n\n\n"), (4, "\n\n\n"), (5, "one line"), (6, "one line"), (7, "Short.\n\n"), (8, "Short.\n\n"),
        (9, "\n".join(own(9, 400))), (10, "\r\n".join(own(10, 3)) + "\n"),
    ]
    rows, out = run(spark, texts)
    assert {i: r["text"] for i, r in rows.items()} == dict(texts)
    assert remove_repeated_lines(out.where("false")).isEmpty()


def test_copies_and_repeated_rows(spark):
    text = "\n".join(PASSAGE)
    df = spark.createDataFrame([(2, text), (1, text), (1, text), (None, text)], "doc_id long, text string")
    rows = remove_repeated_lines(df).collect()
    assert sorted((r["doc_id"] or 0, len(r["text"]) > len(text) / 2) for r in rows) == [(0, False), (1, True), (1, True), (2, False)]


def test_every_line_survives_somewhere(spark):
    rng = random.Random(2)
    pool = [f"A line out of a small pool of long lines, number {i}, which comes up often." for i in range(8)]
    texts = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 30)))) for i in range(60)]
    rows, _ = run(spark, texts)
    before = {line for _, t in texts for line in t.split("\n")}
    assert {line for r in rows.values() for line in r["text"].split("\n")} - {""} == before
    assert sum(r["removed"] for r in rows.values()) > 300


def test_short_passages_and_copies_go_whole(spark):
    texts, expected = [], {}
    for n in range(2, 7):
        for k in range(8):
            i = 100 * n + 2 * k
            shared = [f"Passage {i} is shared by two pages, and this is line {j} of {n} in it." for j in range(n)]
            texts += [(i, "\n".join(own(i, 3) + shared + own(i + 5000, 2))), (i + 1, "\n".join(own(i + 1, 2) + shared + own(i + 6000, 3)))]
            expected |= {i: texts[-2][1], i + 1: "\n".join(own(i + 1, 2) + own(i + 6000, 3))}
    texts += [(10_000 + i, text) for i, text in texts]
    rows, _ = run(spark, texts)
    assert {i: r["text"] for i, r in rows.items()} == expected | {10_000 + i: "" for i in expected}


def test_short_and_uneven_lines_and_blank_ones_between(spark):
    rng = random.Random(4)
    texts, expected = [(5000, "Short.\nLines."), (5001, "Short.\n\nLines.")], {5000: "Short.\nLines.", 5001: ""}
    for i in range(0, 120, 2):
        shared = [f"{i}.{j}" + "x" * rng.choice([0, 0, 3, 20, 90]) if rng.random() < 0.8 else "" for j in range(rng.randrange(2, 14))]
        shared[0], shared[-1] = f"{i} first", f"{i} last"
        texts += [(i, "\n".join(own(i, 1) + shared + own(i + 500, 1))), (i + 1, "\n".join(own(i + 1, 1) + shared + own(i + 900, 1)))]
        expected |= {i: texts[-2][1], i + 1: "\n".join(own(i + 1, 1) + own(i + 900, 1))}
    rows, _ = run(spark, texts)
    assert {i: r["text"] for i, r in rows.items()} == expected


def plainly_removed(texts):
    """Every pair of neighbouring lines is compared with all pairs before it."""
    lines = {i: [(k, line) for k, line in enumerate(text.split("\n")) if line.strip()] for i, text in texts}
    firsts, gone = {}, {i: set() for i in lines}
    for i in sorted(lines):
        for at in range(len(lines[i]) - 1):
            (a, one), (b, two) = lines[i][at : at + 2]
            first = firsts.setdefault((one, two), (i, at))
            if first[0] != i or at >= first[1] + 2:
                gone[i].update(range(a, b + 1))
    return {i: "\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone[i]) for i, text in texts}


def test_equals_comparing_all_pairs_whatever_the_chunks(spark):
    rng = random.Random(7)
    for pool, mean_lines in ((3, 4), (12, 2), (40, 4), (300, 4), (300, 20)):
        runs = [[rng.choice(["", *map(str, range(pool))]) for _ in range(rng.randrange(2, 40))] for _ in range(10)]
        texts = []
        for i in range(80):
            parts = [rng.choice(runs) if rng.random() < 0.5 else [f"own {rng.random()}"] * rng.randrange(1, 4) for _ in range(rng.randrange(6))]
            texts.append((i, "\n".join(line for part in parts for line in part[rng.randrange(3) :])))
        rows, _ = run(spark, texts, mean_lines=mean_lines)
        assert {i: r["text"] for i, r in rows.items()} == plainly_removed(texts)


def test_first_occurrence_is_not_cut_by_an_overlapping_one(spark):
    line = PASSAGE[0]
    rows, _ = run(spark, [(1, "\n".join([line] * 3)), (2, "\n".join([*PASSAGE[1:4], "own", *PASSAGE[1:4]]))])
    assert rows[1]["text"] == "\n".join([line] * 3)
    assert rows[2]["text"] == "\n".join([*PASSAGE[1:4], "own"])
