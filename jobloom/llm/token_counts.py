"""Counting tokens of long corpora without encoding every word.

Most words of a text are single tokens.  Which vocabulary strings encode alone
as one token is settled once, before any text is read; those words are counted
by looking them up, and only the others go through the tokenizer's merges.
"""

from __future__ import annotations

import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from jobloom.llm.rows import add_text_columns, quoted
from jobloom.llm.sentence_pieces import REMEMBERED_CHARS, SPACE, spaced_words, words_are_independent


def words_count_alone(model: bytes) -> bool:
    """Whether a text has as many tokens as its words have when encoded one by one.

    That holds if no piece crosses from a word into the next, and the tokenizer
    puts a space before the text and changes nothing else in it.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    normal = proto.normalizer_spec
    unchanged = normal.add_dummy_prefix and not normal.remove_extra_whitespaces and not normal.precompiled_charsmap
    ordinary = not any(p.type == p.USER_DEFINED for p in proto.pieces) and not proto.trainer_spec.treat_whitespace_as_suffix
    return unchanged and ordinary and words_are_independent(sentencepiece.SentencePieceProcessor(model_proto=model))


def single_token_words(model: bytes) -> frozenset[str]:
    """Words that, with the space before them, encode as exactly one token."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    words = [piece[1:] for piece in pieces if piece[:1] == SPACE and len(piece) > 1 and SPACE not in piece[1:]]
    return frozenset(word for word, ids in zip(words, processor.encode(words)) if len(ids) == 1)


class TokenCounter:
    """Counts tokens of texts, remembering the counts of words it has met."""

    def __init__(self, model: bytes, single: frozenset[str], by_word: bool) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A space at the end of a text is a word without letters, and one token.
        self.single, self.by_word = single | {""}, by_word
        self.counts, self.room = dict.fromkeys(self.single, 1), REMEMBERED_CHARS

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; a null text has none."""
        if not text:
            return 0
        if not self.by_word:
            return len(self.processor.encode(text))
        if self.room < 0:
            self.counts, self.room = dict.fromkeys(self.single, 1), REMEMBERED_CHARS
        words, counts = spaced_words(text.replace(SPACE, " ")), self.counts
        rest = list(set(words).difference(counts))
        for word, ids in zip(rest, self.processor.encode(rest, num_threads=1)):
            counts[word] = len(ids)
            self.room -= len(word) + 20
        return sum(map(counts.__getitem__, words))


def count_tokens(df: DataFrame, model: bytes, text_col: str = "text", name: str = "n_tokens") -> DataFrame:
    """``df`` with the number of tokens the SentencePiece ``model`` gives each whole text.

    No begin, end or other special tokens are counted; their strings inside a
    text are ordinary text.  Null and empty texts have 0.  An existing column
    called ``name`` is replaced.
    """
    by_word = words_count_alone(model)
    single = single_token_words(model) if by_word else frozenset()

    def start():
        counter = TokenCounter(model, single, by_word)
        return lambda texts: ((counter.count(text),) for text in texts)

    return add_text_columns(df, text_col, f"{quoted(name)} long", start)
