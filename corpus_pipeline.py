"""From raw documents to training ids: the corpus operators one after the other.

Each stage takes (spark, docs, data folder) and returns the documents it keeps.
``run`` writes every stage's result before the next one reads it, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from jobloom.llm import decontamination, language_id, line_dedup, sentence_pieces, simhash
from jobloom.plans.tables import table
from jobloom.session import scratch_path


def recognised_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear; texts without letters or between two languages go."""
    found = language_id.identify_languages(docs, language_id.fit_languages(docs))
    return found.where("lang_accepted").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, less the passages that earlier documents have."""
    return line_dedup.remove_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_distance=4)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    found = decontamination.find_benchmark_items(docs, table(spark, data_dir, "benchmark"))
    return found.where("size(leaks) = 0").select(*docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the vocabulary ids of their texts as ``piece_ids``."""
    model = sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentence_pieces.encode_pieces(docs, model)


STAGES = [
    ("language identification", recognised_languages),
    ("repeated passages", without_repeated_passages),
    ("near copies", without_near_copies),
    ("benchmark items", without_benchmark_items),
    ("vocabulary ids", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs, folder = table(spark, data_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
