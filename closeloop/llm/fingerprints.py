"""MinHash fingerprints of whole texts, and the pairs of texts they bring together.

A fingerprint holds, for each of ``PERMUTATIONS`` universal hash functions, the
least value over the text's five-word shingles, cut to 16 bits. The share of equal
values estimates the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeloop.llm.texts import SPACED_WORDS, chunks, shingle_hashes, word_hashes

WORDS = 5
PERMUTATIONS = 128
BANDS = 32
SIMILARITY = 0.8
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, PERMUTATIONS, np.uint32)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of PERMUTATIONS 16-bit values per text. Texts without words, null
    ones included, share one constant row."""
    shingles, splits = shingle_hashes(*word_hashes(texts, SPACED_WORDS), WORDS)
    some = np.flatnonzero(np.diff(splits))
    out = np.full((len(texts), PERMUTATIONS), 0xFFFF, np.uint16)
    if len(some):
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        starts = splits[some]
        for k in range(PERMUTATIONS):
            out[some, k] = np.minimum.reduceat(values * _FACTORS[k] + _SHIFTS[k], starts).astype(np.uint16)
    return out


def _strings(rows: np.ndarray) -> pa.Array:
    """Four hexadecimal digits per value."""
    return pa.array([row.hex() for row in rows.astype(">u2").view("V%d" % (2 * PERMUTATIONS)).ravel().tolist()], pa.string())


def fingerprint(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` as a string. Equal texts have equal fingerprints; null and
    wordless texts share one. A column of that name is replaced."""
    kept = documents.drop("fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column(text)):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, _strings(signatures(part.column(text)))], names=[*part.schema.names, "fingerprint"])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("fingerprint", T.StringType())]))


def similar_texts(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``(text_id, other_id, jaccard)`` between different texts whose shingle
    sets have at least the given Jaccard similarity. An id is the least doc_id with
    exactly that text; ids must not be null.

    Texts that agree in one of BANDS bands of their fingerprints are candidates;
    their shingle sets are then compared exactly. Copies of one text are folded
    before the join, so a group of copies makes no pairs.
    """
    texts = (documents.where("text IS NOT NULL").groupBy(F.sha2("text", 256).alias("digest"))
             .agg(F.min_by("text", "doc_id").alias("text"), F.min("doc_id").alias("text_id")))
    width = 4 * PERMUTATIONS // BANDS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda i: F.xxhash64(i, F.substring("fingerprint", i * width + 1, F.lit(width))))
    keyed = fingerprint(texts.select("text_id", "text")).select("text_id", F.explode(bands).alias("band"))
    other = keyed.select(F.col("text_id").alias("other_id"), "band")
    pairs = keyed.join(other, "band").where("text_id < other_id").select("text_id", "other_id").distinct()
    left = texts.select("text_id", "text")
    right = texts.select(F.col("text_id").alias("other_id"), F.col("text").alias("other_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                part = batch.slice(a, b - a)
                (x, sx), (y, sy) = (shingle_hashes(*word_hashes(part.column(c), SPACED_WORDS), WORDS) for c in ("text", "other_text"))
                found = [_jaccard(x[i:j], y[k:m]) for i, j, k, m in zip(sx, sx[1:], sy, sy[1:])]
                yield pa.RecordBatch.from_arrays([part.column("text_id"), part.column("other_id"), pa.array(found, pa.float64())],
                                                 names=["text_id", "other_id", "jaccard"])

    schema = T.StructType([T.StructField(n, documents.schema["doc_id"].dataType) for n in ("text_id", "other_id")] + [T.StructField("jaccard", T.DoubleType())])
    joined = pairs.join(left, "text_id").join(right, "other_id").select("text_id", "other_id", "text", "other_text")
    return joined.mapInArrow(run, schema).where(F.col("jaccard") >= similarity)


def _jaccard(a: np.ndarray, b: np.ndarray) -> float:
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) or len(b) else 1.0


def _with_followers(documents: DataFrame) -> DataFrame:
    """Deal the documents into ranges of doc_id so that each range also holds the
    first document of the next one, marked as a guest. Every text moves once."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    at = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("nan"))).alias("at")  # the last range takes NaN
    ids = documents.select(at)
    cuts = sorted(set(ids.approxQuantile("at", [i / parts for i in range(1, parts)], 0.1 / parts))) or [0.0]
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="at", outputCol="part", handleInvalid="keep")
    placed = ranges.transform(documents.select("doc_id", "text", at)).drop("at")
    firsts = placed.groupBy("part").agg(F.min("doc_id").alias("doc_id")).orderBy("part").collect()  # a row per range
    if not firsts:
        return placed.withColumn("guest", F.lit(False))
    guests = [(row["doc_id"], firsts[i - 1]["part"]) for i, row in enumerate(firsts)]
    hosts = documents.sparkSession.createDataFrame(guests, T.StructType([T.StructField("first", documents.schema["doc_id"].dataType), T.StructField("host", T.DoubleType())]))
    copies = F.array(F.struct(F.col("part"), F.lit(False).alias("guest")), F.struct(F.col("host").alias("part"), F.lit(True).alias("guest")))
    return (placed.join(F.broadcast(hosts), F.col("doc_id").eqNullSafe(F.col("first")), "left")
            .select("doc_id", "text", F.explode(F.filter(copies, lambda c: c["part"].isNotNull())).alias("copy"))
            .select("doc_id", "text", "copy.*"))


def halfway_edits(documents: DataFrame) -> DataFrame:
    """How fingerprints react to edits: each text, and the same text with the later
    half of its code points replaced by the first as many of the next document (by
    doc_id; the first follows the last).

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``; the last two are the shares of equal values between
    the text's fingerprint and the edited text's or the next document's. Null texts
    count as empty, null ids come last, and rows that share an id follow each other
    by text.
    """
    ordered = _with_followers(documents).repartition("part").sortWithinPartitions("part", "guest", F.col("doc_id").asc_nulls_last(), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                part = batch.slice(a, b - a)
                rows = part if held is None else pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
                held = rows.slice(len(rows) - 1)
                if len(rows) > 1:
                    yield _compare(rows)

    def _compare(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.fill_null(rows.column("text"), "").to_pylist()
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, texts[1:])]
        own, new = signatures(pa.array(texts, pa.string())), signatures(pa.array(edited, pa.string()))
        where = rows.column("part").to_numpy()
        guest = rows.column("guest").to_numpy(zero_copy_only=False)
        real = pa.array((where[:-1] == where[1:]) & ~guest[:-1])
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").slice(0, len(edited)), pa.array([len(t) for t in texts[:-1]], pa.int64()),
             pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), _strings(own[:-1]), _strings(new),
             pa.array((own[:-1] == new).mean(axis=1)), pa.array((own[:-1] == own[1:]).mean(axis=1))],
            names=schema.names).filter(real)

    schema = T.StructType([documents.schema["doc_id"], T.StructField("n_chars", T.LongType()), T.StructField("edited_sha256", T.StringType()),
                           T.StructField("fingerprint", T.StringType()), T.StructField("edited_fingerprint", T.StringType()),
                           T.StructField("near_edited", T.DoubleType()), T.StructField("near_next", T.DoubleType())])
    return ordered.mapInArrow(run, schema)
