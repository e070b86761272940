"""The corpus operators applied to a folder of tables with production settings.

Each function takes ``(spark, tables_dir)`` and returns a result for every row
of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm import (
    fingerprints,
    html_text,
    importance_sampling,
    language_id,
    language_model,
    license_scan,
    near_duplicates,
    nearest_neighbours,
    quality_model,
    quality_rules,
    sentence_pieces,
    token_packing,
)
from telemetra.llm.common import id_text_hash, stored, table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    documents = table(spark, tables_dir, "documents")
    held_out = id_text_hash("doc_id") % 5 == 0
    model = language_id.fit_languages(documents.filter(~held_out))
    found = language_id.identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "letters_per_phrase")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicate documents that each document belongs to, and its size."""
    found = near_duplicates.group_near_duplicates(table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "class_rows")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return quality_rules.judge_quality(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into pieces and packed into sequences of 4096 tokens."""
    return token_packing.pack_sequences(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return sentence_pieces.encode_pieces(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return license_scan.license_digest(license_scan.scan_licenses(table(spark, tables_dir, "documents")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.extract_text(table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log chance of every document under a language model learnt from four fifths of them."""
    documents = table(spark, tables_dir, "documents").withColumn("trains", id_text_hash("doc_id") % 5 != 1)
    scored = language_model.score_texts(documents, "trains")
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learnt quality of every document, fitted to the labels of three quarters of them."""
    held_out = id_text_hash("doc_id") % 4 == 2
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    measured = stored(quality_model.text_statistics(documents), "text-statistics")
    model = quality_model.fit_quality(measured.filter("NOT held_out"), table(spark, tables_dir, "labels"))
    scored = quality_model.score_quality(measured, model)
    return scored.select("doc_id", "held_out", "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def resembling_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for how much their words resemble the benchmark's."""
    documents, benchmark = (table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return importance_sampling.resample(documents, benchmark, percent=10, longest=1, seed=2024).withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and the component of those that lie close together."""
    return fingerprints.group_fingerprints(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
