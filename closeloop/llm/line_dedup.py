"""Removal of lines that several documents repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDED = ("n_lines", "n_dropped")


def line_key(line: Column) -> Column:
    """What two lines have in common when they differ only in case or in white space
    at their ends."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Drop each line whose key has at least ``min_chars`` characters and occurs in at
    least ``min_documents`` documents, except in the first document (by doc_id) that
    has it. The other lines stay in place.

    ``text`` is replaced, ``n_lines`` (before) and ``n_dropped`` are added; other
    columns and repeated rows stay. A null text stays null and counts as one empty
    line. Rows with one doc_id are one document; those without an id are together one
    that comes last.

    Only 128-bit hashes of lines are exchanged to find the repeated ones. A line that
    very many documents share is counted before it moves, and its rows can be split
    over tasks in the join.
    """
    documents = documents.drop(*ADDED)
    ident = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"))
    text = F.coalesce("text", F.lit(""))
    digest = F.xxhash64(text)
    lines = (documents.select(ident.alias("doc"), digest.alias("digest"), F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
             .withColumn("key", line_key(F.col("line"))).withColumn("long", F.length("key") >= min_chars)
             .select("doc", "digest", "at", F.when(F.col("long"), F.xxhash64("key")).alias("h1"), F.when(F.col("long"), F.xxhash64(F.lit(1), "key")).alias("h2")))
    repeated = (lines.where("h1 IS NOT NULL").groupBy("h1", "h2", "doc").agg(F.lit(1).alias("one")).groupBy("h1", "h2")
                .agg(F.count("*").alias("n"), F.min("doc").alias("keeper")).where(F.col("n") >= min_documents).drop("n"))
    gone = (lines.where("h1 IS NOT NULL").join(repeated, ["h1", "h2"]).where("doc != keeper")
            .groupBy(F.col("doc").alias("_gone_doc"), F.col("digest").alias("_gone_digest")).agg(F.collect_set("at").alias("_gone")))
    rows = documents.withColumn("_doc", ident).withColumn("_digest", digest)
    joined = rows.join(gone, (F.col("_doc") == F.col("_gone_doc")) & (F.col("_digest") == F.col("_gone_digest")), "left")
    n_lines = F.size(F.split(text, "\n", -1))
    left = F.array_except(F.sequence(F.lit(0), n_lines - 1), "_gone")
    # Binding the lines to a variable splits each text once, not once per line.
    rebuilt = F.transform(F.array(F.split(text, "\n", -1)), lambda own: F.array_join(F.transform(left, lambda i: own[i]), "\n"))[0]
    return joined.select(*[F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rebuilt).alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns],
                         n_lines.cast("long").alias("n_lines"), F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"))
