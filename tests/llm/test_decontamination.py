import random

from jobloom.llm import decontamination as dc

RNG = random.Random(4)
COMMON = "the of and a to in is that it was for on".split()
RARE = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("ran", "tel", "mos", "vik", "pul", "zor")]


def prose(n):
    return " ".join(RNG.choice(COMMON if RNG.random() < 0.5 else RARE) for _ in range(n))


def test_search_finds_what_scoring_everything_finds(monkeypatch):
    monkeypatch.setattr(dc, "POSTINGS_PER_BLOCK", 4)
    items = [dc.read_item(i, prose(RNG.randrange(9, 60))) for i in range(300)]
    index = dc.BenchmarkIndex(items)
    hits = 0
    for threshold in (0.2, 0.4, 0.6):
        for own in index.by_length:
            for _ in range(60):
                base = RNG.choice(own.items)
                words = list(base.question + base.answer)[: RNG.randrange(4, 50)] + prose(20).split()
                terms = {index.terms[w] for w in words if w in index.terms}
                scores = [0.0] * len(own.items)
                for term in terms & own.postings.keys():
                    for item, weight in zip(own.postings[term].items, own.postings[term].weights):
                        scores[item] += weight
                expected = {i: round(s, 9) for i, s in enumerate(scores) if s >= threshold}
                assert {i: round(s, 9) for i, s in own.search(terms, threshold)} == expected
                hits += len(expected)
    assert hits > 300


def test_leaks_are_found_and_clean_texts_left_alone(spark, monkeypatch):
    items = [(i, prose(RNG.randrange(12, 70))) for i in range(60)] + [(90, None), (91, "the of"), (1, prose(700))]
    docs = [(i, prose(200)) for i in range(40)]
    docs += [(100 + i, f"{prose(90)} {text.upper()}!\n{prose(RNG.randrange(300))}") for i, text in items[:40]]
    docs += [(200, items[-1][1]), (201, None), (202, ""), (203, "the of"), (None, items[5][1]), (100, prose(20_000))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    df = spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, leaks string")
    for per_index in (1000, 25):
        monkeypatch.setattr(dc, "ITEMS_PER_INDEX", per_index)
        out = dc.find_benchmark_items(df, benchmark)
        assert set(out.columns) == set(df.columns)
        got = sorted((str(r["doc_id"]), leak["item"]) for r in out.collect() for leak in r["leaks"])
        assert got == sorted([(str(100 + i), i) for i in range(40)] + [("200", 1), ("None", 5)])
    assert all(not r["leaks"] for r in dc.find_benchmark_items(df, benchmark.where("false")).collect())
    assert dc.find_benchmark_items(df.where("false"), benchmark).isEmpty()


def leaks(spark, items, docs, **more):
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    out = dc.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, **more)
    return {(r["doc_id"], leak["item"]) for r in out.collect() for leak in r["leaks"]}


def test_short_items_must_stand_whole(spark):
    items = [
        (1, "Who painted Guernica?", None), (2, "the of", None), (3, "it was the end of it", None), (4, "毕加索画了格尔尼卡", None),
        (5, "中国人", None), (6, None, None), (7, "", None), (8, "what what what", None),
    ]
    docs = [
        (1, f"{prose(33)} who painted -- GUERNICA {prose(70)}"), (2, f"Guernica, who painted {prose(9)}"), (3, "who painted guernica"),
        (4, f"the of {prose(50)}"), (5, "it was of the end it"), (6, "so it was the end of it"), (7, "我知道毕加索画了格尔尼卡。中国人"),
        (8, "毕加索没有画格尔尼卡了"), (9, "what what, he said"), (10, "what, what, what?"), (11, None), (12, "who painted a guernica"),
    ]
    assert leaks(spark, items, docs) == {(1, 1), (3, 1), (6, 3), (7, 4), (10, 8)}


def test_answers_of_their_own_must_be_there_too(spark):
    question, answer = prose(20), "zwölf graue Reiher"
    items = [(1, question, answer), (2, "who painted it", "Pablo Picasso"), (3, question[::-1], None)]
    docs = [
        (1, f"{prose(60)} {question} {prose(4)} {answer} {prose(60)}"), (2, f"{question} {prose(60)}"), (3, f"{answer} {prose(60)}"),
        (4, "Pablo Picasso? Who painted it?"), (5, "who painted it, Pablo or Picasso"), (6, question[::-1]),
    ]
    assert leaks(spark, items, docs, answer_col="answer") == {(1, 1), (4, 2), (6, 3)}


def test_every_short_item_is_found_wherever_it_stands():
    items = [dc.read_item(i, " ".join(RNG.choices(COMMON + RARE[:20], k=RNG.randrange(3, 8)))) for i in range(400)]
    index = dc.BenchmarkIndex(items)
    hits = 0
    for _ in range(150):
        words = RNG.choices(COMMON + RARE[:20], k=RNG.randrange(1, 90))
        for item in RNG.sample(items, 2):
            at = RNG.randrange(len(words) + 1)
            words[at:at] = item.words
        text = f" {' '.join(words)} "
        expected = {item.id for item in items if f" {' '.join(item.words)} " in text}
        assert {leak["item"] for leak in index.find(text, 0.6, 0.5)} == expected
        hits += len(expected)
    assert hits >= 280
