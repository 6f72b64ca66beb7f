"""Jobs ``(spark, data_dir) -> DataFrame`` that apply each operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollboard.llm import (
    fingerprints,
    fuzzy_passages,
    line_dedup,
    packing,
    page_text,
    personal_data,
    perspectives,
    piece_transducer,
    quality_rules,
    repeated_passages,
    vector_links,
)
from tollboard.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicates_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return fingerprints.group_by_fingerprint(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    return quality_rules.judge(read(spark, data_dir, "documents")).drop("removed_lines", "text_hash", "host")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, removed bytes and a hash of the rest for every document, repeated passages removed."""
    return repeated_passages.digest_repeats(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, at a cosine of 0.9 or more."""
    return vector_links.group_vectors(read(spark, data_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document."""
    return personal_data.report(read(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract(read(spark, data_dir, "pages"))


def speaker_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from the perspective of each of its speakers."""
    return perspectives.rotate(read(spark, data_dir, "conversations"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with small changes."""
    return fuzzy_passages.find_passages(read(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return piece_transducer.encode_documents(read(spark, data_dir, "documents"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, those dropped because others hold them, and a hash of the rest."""
    cleaned = line_dedup.drop_shared_lines(read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
