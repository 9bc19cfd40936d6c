import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from jobloom.llm import sentence_pieces as sp
from jobloom.llm.token_counts import TokenCounter, count_tokens, single_token_words, words_count_alone

TEXTS = [
    "", " ", "  ", "a", " a", "a ", "a  b", "   a   b  ", "The water runs.\nDown\tthere", "<s> x</s> <unk>", "▁x ▁▁ y",
    "日本語  日本 x", "é é ﬁ", "\x00\x07", "😀😀 😀", "word " * 300, "x" * 3000, "aab" * 700 + " b", "▁", "http://a.b/c?d=e&f=1,234.50",
]


@pytest.fixture(scope="module")
def model():
    return sp.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def encoder(model):
    return sp.PieceEncoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return sp.PieceDecoder(model)


@pytest.fixture(scope="module")
def counter(model):
    return TokenCounter(model, single_token_words(model), True)


def whole_search(table, text):
    """The same optimum by a plain search that keeps every position."""
    best = [(0, 0)] + [None] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - table.longest), end):
            piece = text[start:end]
            if piece in table.costs:
                cost = table.costs[piece]
            elif end == start + 1:
                cost = table.byte_cost * len(piece.encode())
            else:
                continue
            if best[end] is None or best[start][0] + cost < best[end][0]:
                best[end] = (best[start][0] + cost, start)
    cuts = [len(text)]
    while cuts[-1]:
        cuts.append(best[cuts[-1]][1])
    cuts.reverse()
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


SMALL = sp.PieceTable(
    {"a": 3, "b": 4, "ab": 5, "ba": 6, "aba": 7, "abab": 8, "▁a": 9, "▁": 10},
    {"a": 50, "b": 50, "ab": 70, "ba": 71, "aba": 100, "abab": 140, "▁a": 60, "▁": 40},
    list(range(100, 356)), 500,
)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab▁ç", max_size=90))
def test_search_equals_one_that_keeps_everything(text):
    expected = []
    for piece in whole_search(SMALL, text):
        expected += [SMALL.ids[piece]] if piece in SMALL.ids else [100 + octet for octet in piece.encode()]
    assert [i for ids in sp.search_pieces(SMALL, iter(text)) for i in ids] == expected
    assert [i for ids in sp.search_pieces(SMALL, text) for i in ids] == expected


def test_ids_come_before_the_text_ends():
    found, early = [], []

    def characters():
        for i in range(10_000):
            yield "abç"[i % 3]
            early.append(len(found))

    for ids in sp.search_pieces(SMALL, characters()):
        found += ids
    assert early[5_000] > 4_000


@pytest.mark.parametrize("text", TEXTS)
def test_decoding_restores_the_text(encoder, decoder, text):
    assert decoder.decode(encoder.encode([text])[0]) == text


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_any_text_is_restored_and_words_do_not_matter(encoder, decoder, text):
    (ids,) = encoder.encode([text])
    assert decoder.decode(ids) == text
    if text:
        marked = sp.SPACE + text.replace(sp.SPACE, sp._LITERAL_MARK).replace(" ", sp.SPACE)
        assert list(ids) == [i for found in sp.search_pieces(encoder.table, marked) for i in found]


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text(alphabet="ab é▁.\n", max_size=40)))
def test_counts_equal_the_library(counter, text):
    assert counter.count(text) == len(counter.processor.encode(text))


def test_columns(spark, model):
    assert words_count_alone(model)
    rows = [(i, t, "s") for i, t in enumerate([*TEXTS, None, "a"])] + [(0, "a", None), (None, "a", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    counted = count_tokens(df, model)
    assert counted.columns == df.columns
    assert all(r["n_tokens"] == len(library.encode(r["text"] or "")) for r in counted.collect())
    restored = sp.decode_pieces(sp.encode_pieces(df, model), model).collect()
    assert len(restored) == len(rows) and all(r["decoded"] == r["text"] for r in restored)
    assert count_tokens(df.where("false"), model).isEmpty() and sp.encode_pieces(df.where("false"), model).isEmpty()
