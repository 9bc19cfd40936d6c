import pytest
from pyspark.sql import functions as F

from jobloom.llm.language_id import fit_languages, held_out, identify_languages

# Invented sentences; odd and even numbers make them differ.
WORDS = {
    "en": "the water of this river runs through the old town and under the stone bridge".split(),
    "nl": "het water van deze rivier loopt door de oude stad en onder de stenen brug".split(),
}


def sentence(lang, i, words=12):
    pool = WORDS[lang]
    return " ".join(pool[(i * 7 + k * (i % 5 + 1)) % len(pool)] for k in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i * 2 + k, sentence(lang, i), lang) for i in range(60) for k, lang in enumerate(WORDS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_texts_are_recognised(labelled):
    model = fit_languages(labelled.where(~held_out("doc_id")))
    found = identify_languages(labelled.where(held_out("doc_id")), model)
    rows = found.collect()
    assert rows and sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r["lang_score"] <= 1 for r in rows)


def test_odd_texts_and_clashing_columns(spark, labelled):
    model = fit_languages(labelled)
    rows = [
        (1, None, "old"), (2, "", "old"), (3, "12 34 !?", "old"), (3, "12 34 !?", "old"),
        (None, sentence("nl", 3), None), (5, sentence("en", 1, 40_000), "old"), (6, "xq", "old"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    found = identify_languages(df, model)
    assert found.columns == ["doc_id", "text", "lang_pred", "lang_score", "lang_accepted"]
    got = {(r["doc_id"], r["lang_pred"], r["lang_accepted"]) for r in found.collect()}
    assert {(1, "und", False), (2, "und", False), (3, "und", False), (None, "nl", True), (5, "en", True)} <= got
    assert found.count() == len(rows)


def test_equal_dictionaries_reject_every_text(spark):
    rows = [(i, sentence("en", i // 2), "ab"[i % 2]) for i in range(40)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    model.dictionaries["b"] = model.dictionaries["a"]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model)
    assert found.where("lang_accepted").isEmpty()


def test_empty_table_teaches_nothing(spark, labelled):
    model = fit_languages(labelled.where(F.lit(False)))
    assert model.dictionaries == {}
    assert {r["lang_pred"] for r in identify_languages(labelled, model).collect()} == {"und"}
    assert identify_languages(labelled.where(F.lit(False)), fit_languages(labelled)).isEmpty()
