"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starframe.llm import (decontamination, lattice, licences, main_text, packing, passages, quality, ranked_search,
                           reply_trees, secrets, simhash)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with counts per kind and digests of their places."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    found = secrets.texts_with_secrets(docs).select("row.doc_id", "spans")
    clean = secrets.without_secrets(docs).select("doc_id")
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    kinds = F.col("spans.kind")
    count = {kind: (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long") for kind in secrets.BASE_KINDS}
    found = found.select(
        "doc_id", *(n.alias(f"n_{kind}") for kind, n in count.items()),
        F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: ~s["example"])).cast("long").alias("n_live"))
    none = [F.lit(0).cast("long").alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    return found.union(clean.select("doc_id", *none, F.sha2(F.lit(""), 256), F.lit(""), F.lit(0).cast("long")))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation as one chat training text, with digests of what reads back from it."""
    texts = reply_trees.formatted_paths(reply_trees.best_paths(reply_trees.linear_replies(turns)))
    back = texts.select("conv", "formatted", reply_trees.parsed_turns(F.col("formatted")).alias("turns"),
                        reply_trees.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("conv").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.char_length("formatted").cast("long").alias("formatted_chars"),
        "formatted")


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the items they come from."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near_items")


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = _table(spark, folder, "pages")
    return (pages.select("page_id", "url", main_text.main_text_column(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def _fold(id_col: str, folds: int):
    """Number of an id's fold: the CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the labels of one fold of three."""
    docs, fold = _table(spark, folder, "documents"), _fold("doc_id", 3)
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(fold != 1))
    scored = docs.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"),
                         model.score_column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, one row per piece."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.packed(_table(spark, folder, "documents"), ranks)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-duplicates and group of every embedding; the first of each group is kept."""
    groups = lattice.near_duplicate_vectors(_table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def shared_passages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that stand in different documents."""
    return passages.shared_passages(_table(spark, folder, "documents")).withColumnRenamed("other_id", "other_doc_id")


def licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names, and how freely they let it be reused."""
    docs = _table(spark, folder, "documents").select("doc_id", licences.licences_column(F.col("text")).alias("found"))
    return docs.select("doc_id", "found.n_words", F.col("found.n_titles").alias("n_base"), "found.first_word", "found.last_word",
                       F.array_join("found.title_labels", ",").alias("base_labels"), F.array_join("found.labels", ",").alias("labels"),
                       F.col("found.freedom").alias("score"))


def documents_like_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
