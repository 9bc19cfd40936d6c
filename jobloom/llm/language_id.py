"""Language identification by compression.

A language is described by a dictionary of short snippets from labelled texts.
A text is encoded with the dictionary of every language; the one that gives the
smallest output names the language, and a text that two dictionaries encode
almost equally well is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.rows import add_text_columns, quoted

UNDETERMINED = "und"
SNIPPET_CHARS = 48
SNIPPETS_PER_TEXT = 32
BLOCK_BYTES = 1024
#: Below this lead of the best dictionary, a finer but slower encoder decides.
SECOND_LOOK_MARGIN = 0.03


@dataclass(frozen=True)
class LanguageModel:
    """Raw dictionary content by language."""

    dictionaries: dict[str, bytes]


def fit_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = 1024,
    dictionary_bytes: int = 131_072,
) -> LanguageModel:
    """Build one dictionary per value of ``lang_col``.

    At most ``sample_texts`` texts of each language are read: ids are dealt
    into that many buckets by hash, and the id of smallest hash stands for its
    bucket, so the sample is spread over the whole table and repeats exactly.
    From each text come up to 32 snippets of 48 characters, since longer ones
    would let a passage quoted in another language decide.  Rows without text
    or label are left out; an empty table gives a model without languages.
    """
    usable = labelled.select(
        F.col(quoted(lang_col)).alias("lang"),
        F.xxhash64(F.col(quoted(id_col)).cast("string")).alias("key"),
        F.col(quoted(text_col)).alias("text"),
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    chosen = (
        usable.groupBy("lang", F.pmod("key", F.lit(sample_texts)).alias("bucket"))
        .agg(F.min("key").alias("key"))
    )
    keys = {row["key"] for row in chosen.select("key").distinct().collect()}
    if not keys:
        return LanguageModel({})
    snippets = F.transform(
        F.sequence(F.lit(1), F.lit(SNIPPETS_PER_TEXT)),
        lambda i: F.substring(
            "text",
            (F.pmod(F.xxhash64("key", i), F.greatest(F.length("text"), F.lit(1))) + 1).cast("int"),
            F.lit(SNIPPET_CHARS),
        ),
    )
    spark = labelled.sparkSession
    wanted = F.broadcast(spark.createDataFrame([(k,) for k in keys], "key long"))
    sample = (
        usable.join(wanted, "key", "left_semi")
        .select("lang", "key", snippets.alias("snippets"))
        .groupBy("lang", "key")
        .agg(F.min("snippets").alias("snippets"))
        .collect()
    )
    dictionaries = {}
    for name in sorted({row["lang"] for row in sample}):
        texts = [row["snippets"] for row in sorted((r for r in sample if r["lang"] == name), key=lambda r: r["key"])]
        pieces, size = [], 0
        for snippet in dict.fromkeys(texts[i][j] for j in range(SNIPPETS_PER_TEXT) for i in range(len(texts))):
            piece = (snippet.partition(" ")[2] or snippet).lower().encode("utf-8", "replace")
            size += len(piece) + 1
            if size > dictionary_bytes:
                break
            pieces.append(piece)
        dictionaries[name] = b"\n".join(pieces)
    return LanguageModel(dictionaries)


def _encoders(model: LanguageModel, **parameters) -> dict[str, zstandard.ZstdCompressor]:
    parameters |= {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    level = parameters.pop("level", None)
    if level:
        settings = zstandard.ZstdCompressionParameters.from_level(level, **parameters)
    else:
        settings = zstandard.ZstdCompressionParameters(**parameters)
    encoders = {}
    for name, content in model.dictionaries.items():
        # An empty dictionary is not allowed; one space says as little.
        data = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=settings)
        encoders[name] = zstandard.ZstdCompressor(dict_data=data, compression_params=settings)
    return encoders


def _sizes(encoders: dict[str, zstandard.ZstdCompressor], data: bytes) -> list[tuple[int, str]]:
    """Encoded size by language, smallest first; equal sizes by name.

    Blocks are encoded on their own: a long text would else be described by its
    own beginning and not by the dictionary.
    """
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    return sorted((sum(len(encoder.compress(b)) for b in blocks), name) for name, encoder in encoders.items())


def _lead(sizes: list[tuple[int, str]]) -> float:
    return (sizes[1][0] - sizes[0][0]) / sizes[0][0] if len(sizes) > 1 else 1.0


def language_classifier(model: LanguageModel, min_margin: float) -> Callable[[str | None], tuple[str, float, bool]]:
    """A function from a text to (language, score, accepted)."""
    fast = _encoders(
        model, strategy=zstandard.STRATEGY_GREEDY, window_log=17, hash_log=16, chain_log=16,
        search_log=4, min_match=4, target_length=32,
    )
    fine = _encoders(model, level=12)

    def classify(text: str | None) -> tuple[str, float, bool]:
        if not fast or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        data = b" " + text.lower().encode("utf-8", "replace")
        sizes = _sizes(fast, data)
        if _lead(sizes) < SECOND_LOOK_MARGIN:
            sizes = _sizes(fine, data)
        score = 1 / sum(math.exp(max(-700, sizes[0][0] - size)) for size, _ in sizes)
        return sizes[0][1], score, _lead(sizes) >= min_margin

    return classify


def identify_languages(
    df: DataFrame, model: LanguageModel, text_col: str = "text", min_margin: float = 0.002
) -> DataFrame:
    """``df`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``.

    ``lang_accepted`` is false where the runner-up's output is less than
    ``min_margin`` larger than the best one, as a share of it.  A text that is
    null or has no letter, or a model without languages, gives ``und``, score 0,
    not accepted.  Whole texts count, block by block.  Rows are neither dropped
    nor merged; existing columns of the three names are replaced.
    """

    def start():
        classify = language_classifier(model, min_margin)
        return lambda texts: map(classify, texts)

    return add_text_columns(df, text_col, "lang_pred string, lang_score double, lang_accepted boolean", start)


def held_out(id_col: str) -> Column:
    """True for the quarter of ids that is kept for measuring accuracy."""
    return F.crc32(F.coalesce(F.col(quoted(id_col)).cast("string"), F.lit("")).cast("binary")) % 4 == 2
