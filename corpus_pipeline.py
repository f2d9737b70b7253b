"""From raw documents to tokenised training text.

Each stage takes ``(spark, documents, folder of tables)`` and returns the documents that
it keeps, with the same columns; the last one adds the token ids. ``run`` stores every
stage's result before the next one reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeloop.llm.byte_bpe import encode
from closeloop.llm.decontamination import contaminated, find_benchmark_passages
from closeloop.llm.language_id import fit_languages, identify_languages
from closeloop.llm.line_dedup import drop_repeated_lines
from closeloop.llm.near_duplicates import drop_near_duplicates
from closeloop.session import checkpoint_dir

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those unlike every language in the labels.
    Without any label, all stay."""
    model = fit_languages(documents)
    if not model.languages:
        return documents
    return identify_languages(documents, model).where("accepted").select(documents.columns)


def remove_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document has; ``n_chars`` follows the text. A document
    that loses more than three quarters of its characters was a copy with changes, and
    the rest of it goes too."""
    whole = F.length(F.coalesce("text", F.lit("")))
    found = drop_repeated_lines(documents.withColumn("_whole", whole))
    left = found.where((F.col("n_dropped") == 0) | (4 * F.length("text") >= F.col("_whole")))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return drop_near_duplicates(documents).select(documents.columns)


def remove_benchmark_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark passages."""
    found = find_benchmark_passages(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(~contaminated(F.size("hit_words"), F.col("n_words"))).select(documents.columns)


def tokenise(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add the token ids and whether they decode to exactly the text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode(documents, path).select(*documents.columns, "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "restored")


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", remove_benchmark_copies),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents.parquet``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    store = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, documents, folder).write.parquet(f"{store}/{name}")
        documents = spark.read.parquet(f"{store}/{name}")
    return documents
