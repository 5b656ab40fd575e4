"""The corpus operators over a folder of tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet`` and ``benchmark.parquet``, and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballpark.llm import (
    decontamination,
    hard_negatives,
    host_rules,
    jaccard_join,
    language_profiles,
    line_dedup,
    packing,
    phrases,
    sharding,
    simhash,
    suffix_dedup,
    template_extraction,
    url_rules,
)

#: Address rules: verdict, host with all hosts below it, and how the path starts.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Documents are split into this many folds by a checksum of their id; one is held out.
FOLDS, HELD_OUT_FOLD = 4, 2
SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = template_extraction.extract_pages(pages)
    return texts.select("row.*", "text", F.length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word shingles."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"), width=3, percent=90)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three folds out of four."""
    documents = _table(spark, data_dir, "documents")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS))
    held_out = F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))
    profiles = language_profiles.learn_profiles(documents.where(~held_out))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    return language_profiles.predict_languages(rows, profiles).select("row.*", "lang_pred", "score")


def repeated_line_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of whole lines that an earlier document has too."""
    return line_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def repeated_word_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty or more words that stand somewhere earlier too."""
    return suffix_dedup.repeated_passages(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages' addresses the rules allow and which they block."""
    rules = url_rules.publish_rules(spark, URL_RULES)
    judged = url_rules.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and whether it and its source are good enough."""
    judged = host_rules.judge(_table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select("row.doc_id", "stats.*", "base_failed", "kept")


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, with equal texts together."""
    shards = sharding.shard(_table(spark, data_dir, "documents"), SHARDS)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items they hold."""
    return decontamination.benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def hard_negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, with a seventh of the labels moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(rows, anchors=F.col("vec_id") % 100 == 0)


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near copies."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's best phrases of two and three words."""
    return phrases.mine_phrases(_table(spark, data_dir, "documents"))
