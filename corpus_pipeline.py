"""From raw documents to packed training sequences.

Documents of low quality go, one of each group of near-duplicates stays,
documents that hold benchmark passages go, secrets are masked, and what is left
is packed into token sequences.

Every stage takes any documents. A null text counts as empty: it has no quality
to speak of, is a near-duplicate of other texts without words, holds no
passage or secret, and is packed as its closing token. Repeated rows are
judged each; one of them stays among near-duplicates. No documents give none.
Columns beside ``doc_id`` and ``text`` pass through unread; only ``n_chars`` is
counted anew where a text was changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starframe.llm import decontamination, packing, quality, secrets, simhash
from starframe.session import stored


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep what the quality model scores 0.5 or more; it learns from all labels."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.score_column(F.col("text")) >= 0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most 2 bits."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_bits=2)


def decontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without a passage of a benchmark item."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep all documents, with their secrets masked and lengths counted anew."""
    masked = secrets.redact_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents and their places in sequences of 1,024 tokens."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark", decontaminated_documents),
    ("secrets", documents_without_secrets),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
