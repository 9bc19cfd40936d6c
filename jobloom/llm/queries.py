"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm import decontamination, language_id, line_dedup, neighbours, pii, sentence_pieces, simhash, token_counts, warc
from jobloom.plans.tables import table_path
from jobloom.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = _table(spark, data_dir, "documents")
    model = language_id.fit_languages(documents.where(~language_id.held_out("doc_id")))
    found = language_id.identify_languages(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id",
        language_id.held_out("doc_id").alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the smallest document id among its near copies."""
    groups = simhash.simhash_groups(_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def _piece_model() -> bytes:
    return sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = token_counts.count_tokens(documents, _piece_model())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary ids of every document, and whether decoding them gives the text back."""
    model = _piece_model()
    encoded = sentence_pieces.encode_pieces(_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    decoded = sentence_pieces.decode_pieces(encoded, model)
    return decoded.select(
        "doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("restored")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as read back from the archive that it is written to."""
    path = scratch_path(spark, "archive")
    warc.write_archive(_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        F.expr("try_cast(record_id AS BIGINT)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("try_cast(refers_to AS BIGINT)").alias("refers_to"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every document without the passages that earlier documents have, and the lines removed."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents, removed_col="removed_lines")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items: a row for each document and item found in it."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_items(documents, _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id",
        F.col("leak.item").alias("item_id"),
        F.col("leak.score").alias("score"),
        F.col("leak.question").alias("question_overlap"),
        F.col("leak.answer").alias("answer_overlap"),
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links of every embedding among those of its label."""
    found = neighbours.linked_vectors(_table(spark, data_dir, "embeddings"), threshold=0.93)
    return found.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the regular spans, and all spans."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    tagger = pii.train_tagger(pii.labelled_windows(documents))
    found = pii.find_personal_data(documents, tagger)
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(F.expr(written.format("filter(spans, s -> s.regular)")), 256).alias("base_sha256"),
        F.expr(written.format("spans")).alias("spans"),
    )
