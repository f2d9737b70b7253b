"""Corpus reports, each a function ``(spark, folder of tables) -> DataFrame``.

The folder holds ``documents.parquet`` (``doc_id, text, lang``), ``pages.parquet``
(``page_id, url, html``) and ``benchmark.parquet`` (``item_id, text``). Tokenizer files
are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeloop.llm import (byte_bpe, decontamination, fingerprints, html_text, language_id, line_dedup, lm_scoring,
                           near_duplicates, sharding, token_counts, web_archive)
from closeloop.session import checkpoint_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_remainder(divisor: int) -> F.Column:
    """A stable split of the documents that does not depend on their order."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it
    again, with digests of both sides, to prove that a tokenised corpus loses nothing."""
    return byte_bpe.round_trip_digests(_documents(spark, folder), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, payloads that repeat as revisits, and list the records as
    they are read back from the packages."""
    store = f"{checkpoint_dir(spark)}/web-archive"
    packages = web_archive.archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), store)
    return web_archive.read_archives(packages, store).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, copies of a text together, with a row
    number inside each shard for training loops that resume by position."""
    documents = _documents(spark, folder).select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.assign_shards(documents).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and which items."""
    found = decontamination.find_benchmark_passages(_documents(spark, folder).select("doc_id", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), decontamination.contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of ``limit`` tokens."""
    documents = _documents(spark, folder).select("doc_id", "text", token_counts.utf8_bytes(F.col("text")).alias("n_bytes"))
    return token_counts.count_tokens(documents, _tokenizer("byte_bpe_50k.json")).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of removing the lines that documents share: lines before, lines dropped,
    and a digest of what is left."""
    found = line_dedup.drop_repeated_lines(_documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of half-replaced versions, to see how well
    likeness of fingerprints tells an edited text from another one."""
    return fingerprints.halfway_edits(_documents(spark, folder).select("doc_id", "text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labels;
    the held-out quarter shows the accuracy."""
    documents = _documents(spark, folder).select("doc_id", "text", "lang")
    held_out = _id_remainder(4) == 2
    model = language_id.fit_languages(documents.where(~held_out))
    return language_id.identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a word model of nine tenths of them."""
    found = lm_scoring.score_texts(_documents(spark, folder), _id_remainder(10) != 0)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates that each document belongs to; most are alone."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder).select("doc_id", "text")).select("doc_id", "class_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without menus, adverts and the like."""
    found = html_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
