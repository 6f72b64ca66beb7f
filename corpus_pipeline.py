"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns them in the same columns; the
last returns the pieces of documents packed into sequences. ``run`` writes every stage's result to
the shared folder and reads it again, so a lost executor costs one stage at most.

In every stage a null text counts as an empty one, an empty table gives an empty table, and columns
that the stage does not know are passed on as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollboard.llm import fingerprints, packing, personal_data, quality_rules, repeated_passages
from tollboard.session import fresh_dir
from tollboard.sources.tables import table_path


#: Bytes of the shortest passage that may occur once only: about 50 words of prose.
PASSAGE_BYTES = 250


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop poor documents, among them empty ones, and the lines that a source repeats."""
    return quality_rules.clean(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, repeated rows included."""
    return fingerprints.keep_one_per_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of about 50 words or more that occur more than once."""
    return repeated_passages.remove_repeats(docs, PASSAGE_BYTES)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses, card numbers and phone numbers by their kind."""
    return personal_data.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
