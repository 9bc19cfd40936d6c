"""Encoding texts into SentencePiece vocabulary ids by a streaming Viterbi search, and back.

Of all ways to cut a text into vocabulary pieces, the search takes the one of
lowest total cost.  It keeps only the positions that a piece may still start
from, and gives out ids as soon as all remaining paths share a boundary, so a
text of any length needs the memory of a few pieces.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from jobloom.llm.rows import add_text_columns, quoted

SPACE = "▁"
#: Costs are whole numbers, so that sums are exact and ties are real ties.
COST_UNIT = 1_000_000
_SPACED_WORD = re.compile(" +[^ ]*")
#: Characters of words whose result a task remembers before it starts afresh.
REMEMBERED_CHARS = 16_000_000
_UNREACHED = 1 << 62


def read_model(path: str) -> bytes:
    """The content of a ``.model`` file, to be sent along with tasks."""
    with open(path, "rb") as file:
        return file.read()


def spaced_words(text: str) -> list[str]:
    """``text`` cut before each run of spaces, every part without its first space.

    A space is put before the text first, as the tokenizer does, so each part
    stands for one space and what follows; further spaces of a run stay.
    """
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [part[1:] for part in _SPACED_WORD.findall(" " + text)]
    return text.split(" ")


def words_are_independent(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether no piece goes on over a space into the next word."""
    return not any(re.search(f"[^{SPACE}]{SPACE}", processor.id_to_piece(i)) for i in range(processor.get_piece_size()))


@dataclass
class PieceTable:
    """Pieces with ids and costs, and the character tree that the search walks."""

    ids: dict[str, int]
    costs: dict[str, int]
    byte_ids: list[int]
    byte_cost: int
    tree: dict = field(init=False)
    longest: int = field(init=False)

    def __post_init__(self) -> None:
        # Pieces are read from their end.  By character: cost and id of the piece
        # that begins there, if any, and the tree of what may stand before it.
        self.tree = {}
        for piece, number in sorted(self.ids.items(), key=lambda item: -len(item[0])):
            node = self.tree
            for character in piece[:0:-1]:
                node = node.setdefault(character, (None, 0, {}))[2]
            node[piece[0]] = (self.costs[piece], number, node.get(piece[0], (None, 0, {}))[2])
        self.longest = max(map(len, self.ids), default=1)


def piece_table(model: bytes) -> PieceTable:
    """The ordinary pieces of a SentencePiece model with their costs.

    A unigram model states log probabilities.  A merge model only ranks its
    pieces; their probability is then taken as falling with the rank (Zipf's
    law).  A character outside the vocabulary is written as its UTF-8 bytes, at
    a cost above that of any piece.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = processor.get_piece_size()
    ordinary = [
        i for i in range(size)
        if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i) or processor.is_byte(i))
    ]
    scores = {i: processor.get_score(i) for i in ordinary}
    ranked = all(float(score).is_integer() for score in scores.values())
    norm = math.log(max(2.0, math.log(size + 1)))
    costs = {
        processor.id_to_piece(i): round(COST_UNIT * (norm + math.log(2 - score) if ranked else -score))
        for i, score in scores.items()
    }
    byte_ids = [processor.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
    return PieceTable(
        {processor.id_to_piece(i): i for i in ordinary}, costs, byte_ids, max(costs.values(), default=0) + 10 * COST_UNIT
    )


def _settle(table: PieceTable, window: str, cost: list, origin: list, piece: list) -> None:
    """Extend the three lists, which hold the first positions of ``window``, to its end.

    What is best for a position depends on the text before it only.
    """
    tree, longest, size, backwards = table.tree, table.longest, len(window), window[::-1]
    for end in range(len(cost), size + 1):
        least, at, node = _UNREACHED, end, tree
        for character in backwards[size - end : size - end + longest]:
            entry = node.get(character)
            if entry is None:
                break
            at -= 1
            own, number, node = entry
            if own is not None and cost[at] + own <= least:
                least, start, chosen = cost[at] + own, at, number
        alone = tree.get(window[end - 1])
        if alone is None or alone[0] is None:
            by_bytes = cost[end - 1] + table.byte_cost * len(_octets(window[end - 1]))
            if by_bytes < least:
                least, start, chosen = by_bytes, end - 1, -1
        cost.append(least)
        origin.append(start)
        piece.append(chosen)


def _ids_up_to(table: PieceTable, window: str, end: int, origin: list, piece: list) -> list[int]:
    found = []
    while end:
        if piece[end] >= 0:
            found.append(piece[end])
        else:
            found.extend(table.byte_ids[octet] for octet in reversed(_octets(window[end - 1])))
        end = origin[end]
    found.reverse()
    return found


def search_pieces(table: PieceTable, text: Iterable[str]) -> Iterator[list[int]]:
    """Ids of the cheapest way to cut ``text``, in lists as they become certain.

    ``text`` is a string or a stream of strings, with spaces marked by U+2581.
    For each position of the uncommitted window, ``cost`` is that of the best
    path to it, ``origin`` where its last piece starts and ``piece`` the
    piece's id.  Of equal costs, the longer last piece wins.
    """
    window, cost, origin, piece, patience = "", [0], [0], [0], 0
    for block in _blocks(text, 4 * table.longest):
        window += block
        _settle(table, window, cost, origin, piece)
        if len(window) < patience:
            continue
        # Only the last positions can be where a later piece starts.  Follow
        # their paths back until they share one boundary.
        open_ends = set(range(max(0, len(window) - table.longest + 1), len(window) + 1))
        while len(open_ends) > 1:
            last = max(open_ends)
            open_ends.remove(last)
            open_ends.add(origin[last])
        (boundary,) = open_ends
        if boundary:
            yield _ids_up_to(table, window, boundary, origin, piece)
            window, cost, piece = window[boundary:], cost[boundary:], piece[boundary:]
            origin = [start - boundary for start in origin[boundary:]]
        # Paths that have not met are looked at again when the window has doubled.
        patience = 0 if boundary else 2 * len(window)
    if window:
        yield _ids_up_to(table, window, len(window), origin, piece)


def _octets(character: str) -> bytes:
    # A space mark that the text itself holds comes as U+FFFFF (see ``encode_text``).
    return (SPACE if character == _LITERAL_MARK else character).encode("utf-8", "surrogatepass")


def _blocks(text: Iterable[str], size: int) -> Iterator[str]:
    if isinstance(text, str):
        return (text[i : i + size] for i in range(0, len(text), size))
    return iter(text)


#: Stands for a U+2581 of the text, which would else come back as a space.
_LITERAL_MARK = "\U000fffff"


class PieceEncoder:
    """Encodes texts, remembering the ids of words it has met."""

    def __init__(self, model: bytes) -> None:
        self.table = piece_table(model)
        self.by_word = words_are_independent(sentencepiece.SentencePieceProcessor(model_proto=model))
        self.known: dict[str, bytes] = {}
        self.room = REMEMBERED_CHARS

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``, each with the space before it, as 32-bit integers.

        In sorted order, a word keeps the search results of the beginning that
        it shares with the one before.
        """
        previous, cost, origin, piece = "", [0], [0], [0]
        for word in sorted(words):
            self.room -= len(word) + 20
            marked = SPACE + word.replace(" ", SPACE)
            if len(marked) > 4 * self.table.longest:
                self.known[word] = array("i", chain.from_iterable(search_pieces(self.table, marked))).tobytes()
                continue
            shared = 0
            for a, b in zip(previous, marked):
                if a != b:
                    break
                shared += 1
            del cost[shared + 1 :], origin[shared + 1 :], piece[shared + 1 :]
            _settle(self.table, marked, cost, origin, piece)
            self.known[word] = array("i", _ids_up_to(self.table, marked, len(marked), origin, piece)).tobytes()
            previous = marked

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Ids of each whole text; null for null, none for an empty text.

        No piece crosses from one word to the next, so all paths meet at every
        space that follows a word, and words can be searched one by one.
        """
        if self.room < 0:
            self.known, self.room = {}, REMEMBERED_CHARS
        clean = [text and text.replace(SPACE, _LITERAL_MARK) for text in texts]
        split = [(spaced_words(text) if self.by_word else [text]) if text else [] for text in clean]
        known = self.known
        self._learn(list(set(chain.from_iterable(split)).difference(known)))
        return [
            None if text is None else np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
            for text, words in zip(texts, split)
        ]


class PieceDecoder:
    """Turns ids back into the text they came from."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.octets = [
            bytes([int(processor.id_to_piece(i)[3:5], 16)]) if processor.is_byte(i)
            else b"" if processor.is_control(i) or processor.is_unknown(i)
            else processor.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(size)
        ]

    def decode(self, ids: list[int] | None) -> str | None:
        """The text of ``ids``, without the space that encoding puts before it."""
        if ids is None:
            return None
        return b"".join(map(self.octets.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_pieces(df: DataFrame, model: bytes, text_col: str = "text", name: str = "piece_ids") -> DataFrame:
    """``df`` with the vocabulary ids of each whole text as an integer array.

    Null texts give null, empty ones an empty array.  ``decode_pieces`` restores
    every text exactly.  An existing column called ``name`` is replaced.
    """

    def start():
        encoder = PieceEncoder(model)
        return lambda texts: zip(encoder.encode(texts))

    return add_text_columns(df, text_col, f"{quoted(name)} array<int>", start)


def decode_pieces(df: DataFrame, model: bytes, ids_col: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """``df`` with the text that each array of ids stands for; null for null."""

    def start():
        decoder = PieceDecoder(model)
        return lambda rows: ((decoder.decode(ids),) for ids in rows)

    return add_text_columns(df, ids_col, f"{quoted(name)} string", start)
