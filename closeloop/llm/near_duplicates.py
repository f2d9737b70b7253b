"""Groups of near-duplicate documents by weighted Jaccard similarity.

A document is a set of five-word shingles weighted by TF-IDF. Improved consistent
weighted sampling draws a shingle for each of several hash functions such that two
documents draw the same one with a probability equal to their weighted Jaccard
similarity. Documents that agree in a band of draws are candidates, and candidates are
linked if their similarity reaches the threshold, either with these weights or with all
shingles alike. So a pair stays linked however many other documents share its text.

Rarity has a floor: shingles found in fewer than one of FREQUENT documents all weigh the
same. So only a bounded number of frequent shingles has to be known, with their exact
document frequencies, and weights mean the same in a corpus of any size.

In a bucket of many candidates all are first compared with one of them. Links join
documents into components, and only members of one bucket that are still in different
components are then compared with each other. So groups of copies never produce all
their pairs, and no link that could change a component is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeloop.llm.components import connected_components
from closeloop.llm.stored import stored
from closeloop.llm.texts import SPACED_WORDS, chunks, shingle_hashes, word_hashes

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 14, 4
DRAWS = BANDS * ROWS
# Candidates whose draws agree less than this are not compared. With all shingles alike at
# 0.8, the weighted similarity is two thirds at least; about one such pair in 2,000 falls below.
LEAST_AGREEMENT = 0.45
FREQUENCY_CELLS = 1 << 18
FREQUENT = 128
BLOCK = 256
POOL = 4096  # rows of random variates that shingles share

_RANDOM = np.random.default_rng(7)
_R = _RANDOM.gamma(2, 1, (DRAWS, POOL)).astype(np.float32)
_LOG_C = np.log(_RANDOM.gamma(2, 1, (DRAWS, POOL))).astype(np.float32)
_BETA = _RANDOM.random((DRAWS, POOL)).astype(np.float32)
_SEEDS = _RANDOM.integers(0, 2**31, DRAWS, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text (48-bit hashes, ascending), how often each
    occurs, and where each text starts among them."""
    shingles, splits = shingle_hashes(*word_hashes(texts, SPACED_WORDS), WORDS)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(splits))
    out, counts, owners = [], [], []
    for low in range(0, len(texts), 1 << 16):  # the owner fits the upper 16 bits
        part = slice(splits[low], splits[min(low + (1 << 16), len(texts))])
        keys, n = np.unique(((owner[part] - np.uint64(low)) << np.uint64(48)) | (shingles[part] >> np.uint64(16)), return_counts=True)
        out.append(keys & np.uint64((1 << 48) - 1))
        counts.append(n)
        owners.append((keys >> np.uint64(48)).astype(np.int64) + low)
    sizes = np.bincount(np.concatenate(owners), minlength=len(texts)) if out else np.zeros(0, np.int64)
    return np.concatenate(out or [np.zeros(0, np.uint64)]), np.concatenate(counts or [np.zeros(0)]), np.concatenate(([0], np.cumsum(sizes)))


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(FREQUENCY_CELLS)).astype(np.int64)


def frequent_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that more than one of FREQUENT documents has, sorted, and their inverse
    document frequency, scaled to run from 1 (in every document) to 2 (at the limit). The
    scale keeps a shingle that a large group of copies shares from losing its weight.

    A first count by hash cell leaves few cells that can hold such a shingle. Their number
    is at most FREQUENT times the mean number of shingles of a document.
    """

    def by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(FREQUENCY_CELLS, np.int64), 0
        for batch in batches:
            for a, b in chunks(batch.column(0)):
                shingles, _, splits = shingle_counts(batch.column(0).slice(a, b - a))
                total += np.bincount(_cell(shingles), minlength=FREQUENCY_CELLS)
                texts += int((np.diff(splits) > 0).sum())
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, -1).astype(np.int32)), pa.array(np.append(total[some], texts))], names=["cell", "n"])

    texts = documents.select("text")
    counts = texts.mapInArrow(by_cell, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(FREQUENCY_CELLS + 1, np.int64)
    table[counts["cell"].to_numpy(np.int64)] = counts["n"]
    n_texts = int(table[-1])
    least = 1 + n_texts / FREQUENT
    full = documents.sparkSession.sparkContext.broadcast(table[:-1] > least)

    def by_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column(0)):
                shingles = shingle_counts(batch.column(0).slice(a, b - a))[0]
                keys, n = np.unique_counts(np.sort(shingles[full.value[_cell(shingles)]]))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    found = (texts.mapInArrow(by_shingle, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") > least).orderBy("shingle").toPandas())
    share = (found["n"].to_numpy(np.float64) - 1) / max(n_texts, 1)
    # The last entry is no shingle; it stands for all others.
    keys = np.append(found["shingle"].to_numpy(np.int64).astype(np.uint64), np.uint64(0xFFFFFFFFFFFFFFFF))
    return keys, np.append(1 - np.log(share) / np.log(FREQUENT), 2).astype(np.float32)


def weights(shingles: np.ndarray, counts: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """TF-IDF with a logarithmic term frequency."""
    keys, rarity = frequent
    at = np.searchsorted(keys, shingles)
    return (1 + np.log(counts)).astype(np.float32) * np.where(keys[at] == shingles, rarity[at], np.float32(2))


def draws(texts: pa.Array, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The samples of each text, as 32-bit values; a text without words has zeros."""
    shingles, counts, splits = shingle_counts(texts)
    some = np.flatnonzero(np.diff(splits))
    out = np.zeros((len(texts), DRAWS), np.uint32)
    if not len(some):
        return out
    log_weight = np.log(weights(shingles, counts, frequent))
    row = (shingles >> np.uint64(20)).astype(np.int64) % POOL
    ident = (shingles ^ (shingles >> np.uint64(24))).astype(np.uint32)
    for k in range(DRAWS):
        r, beta = _R[k][row], _BETA[k][row]
        step = np.floor(log_weight / r + beta)
        value = _LOG_C[k][row] - r * (step - beta) - r
        bits = value.view(np.int32)
        ordered = (bits ^ ((bits >> 31) & np.int32(0x7FFFFFFF))).astype(np.int64) << 32
        drawn = (ident ^ step.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1)) * _SEEDS[k]
        out[some, k] = np.minimum.reduceat(ordered | drawn, splits[some]).astype(np.uint32)
    return out


def _sketches(documents: DataFrame, frequent) -> DataFrame:
    """``node, draws, bands`` for each text that has words; a node is a digest of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                part = batch.slice(a, b - a)
                found = draws(part.column("text"), frequent.value)
                part, found = part.filter(pa.array(found.any(axis=1))), found[found.any(axis=1)]
                bands = np.zeros((len(found), BANDS), np.uint64)
                for j in range(ROWS):
                    bands = (bands + found[:, j::ROWS]) * np.uint64(0xD6E8FEB86659FD93)
                    bands ^= bands >> np.uint64(29)
                ends = pa.array(np.arange(len(found) + 1) * BANDS, pa.int32())
                rows = [r.tobytes() for r in found.astype(np.uint16)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("node"), pa.array(rows, pa.binary()),
                                                  pa.ListArray.from_arrays(ends, pa.array(bands.ravel().view(np.int64)))], names=["doc_id", "node", "draws", "bands"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("node", T.BinaryType()), T.StructField("draws", T.BinaryType()),
                           T.StructField("bands", T.ArrayType(T.LongType(), False))])
    return documents.mapInArrow(run, schema)


def _agreeing(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` whose draws agree often enough to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, DRAWS) for c in ("draws_a", "draws_b"))
                yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(axis=1) >= LEAST_AGREEMENT))

    return pairs.select("a", "b", "draws_a", "draws_b").mapInArrow(run, "a binary, b binary").distinct()


def _links(pairs: DataFrame, texts: DataFrame, frequent, similarity: float) -> DataFrame:
    """Those pairs that reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column("text_a")):
                part = batch.slice(start, stop - start)
                (s, v, at), (t, w, to) = (_weighted(part.column(c), frequent.value) for c in ("text_a", "text_b"))
                found = [_alike(s[at[i]: at[i + 1]], v[at[i]: at[i + 1]], t[to[i]: to[i + 1]], w[to[i]: to[i + 1]], to[i + 1: i + 2] - to[i], similarity)[0] for i in range(len(part))]
                yield part.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a binary, b binary")


def _weighted(texts: pa.Array, frequent: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles, their weights, and where each text starts."""
    shingles, counts, splits = shingle_counts(texts)
    return shingles, weights(shingles, counts, frequent).astype(np.float64), splits


def _alike(mine: np.ndarray, own: np.ndarray, others: np.ndarray, theirs: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether a text reaches the similarity with each of the texts that follow each other
    in ``others`` with these sizes."""
    starts = np.cumsum(sizes) - sizes
    place = np.minimum(np.searchsorted(mine, others), len(mine) - 1)
    hit = mine[place] == others
    common = np.add.reduceat(hit.astype(np.int64), starts)
    shared = np.add.reduceat(np.where(hit, np.minimum(own[place], theirs), 0), starts)
    either = own.sum() + np.add.reduceat(theirs, starts) - shared
    return (common >= similarity * (len(mine) + sizes - common)) | (shared >= similarity * either)


def near_duplicate_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Add ``class_id`` to every row: documents with one class_id are connected by links
    of at least the given similarity. A class is named by its least doc_id.

    Equal texts are one class, also without words. A null text is a class of its own.
    Repeated rows and other columns stay; a column named ``class_id`` is replaced. The
    name of a class is null if none of its documents has an id.
    """
    return _classes(documents.drop("class_id"), similarity).drop("_class")


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each class, that with the least doc_id. All rows with a null
    text stay."""
    found = _classes(documents.drop("class_id"), similarity).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    texts = found.where("text IS NOT NULL").dropDuplicates(["_class"])
    return texts.union(found.where("text IS NULL")).drop("_class", "class_id")


def _classes(documents: DataFrame, similarity: float) -> DataFrame:
    """The documents with ``class_id`` and ``_class``, the node that stands for it."""
    named = documents.withColumn("_node", F.unhex(F.md5("text")))
    texts = named.where("text IS NOT NULL").select("doc_id", F.col("_node").alias("node"), "text")
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents))
    members = stored(_sketches(texts, frequent))
    # One row per distinct text stands for its copies.
    chosen = members.groupBy("node").agg(F.min("doc_id").alias("least"), F.first("draws").alias("draws"), F.first("bands").alias("bands"))
    spread = chosen.select("node", F.posexplode("bands").alias("band", "key"))
    first = (spread.groupBy("band", "key").agg(F.count("*").alias("n"), F.min_by("node", F.xxhash64("node", "band")).alias("first"))
             .where("n > 1"))
    # Draws are wide: only texts that share a bucket carry them on.
    leaders = chosen.select(F.col("node").alias("first"), F.struct("node", "draws").alias("other"))
    buckets = stored(spread.join(first, ["band", "key"]).join(chosen, "node").join(leaders, "first").drop("first"))
    used = buckets.select("node", F.col("least").alias("doc_id")).distinct()
    candidates = stored(texts.join(used, (texts["node"] == used["node"]) & texts["doc_id"].eqNullSafe(used["doc_id"]))
                        .select(texts["node"], "text").dropDuplicates(["node"]))
    pairs = _agreeing(buckets.where("node != other.node").select(
        F.col("node").alias("a"), F.col("other.node").alias("b"), F.col("draws").alias("draws_a"), F.col("other.draws").alias("draws_b")))
    links = stored(_links(pairs, candidates, frequent, similarity))
    groups = connected_components(links)
    more = stored(_links_across(buckets.drop("other", "least"), groups, candidates, frequent, similarity))
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    ids = texts.groupBy("node").agg(F.min("doc_id").alias("least")).join(groups, "node", "left").withColumn("_class", F.coalesce("component", "node"))
    names = ids.groupBy("_class").agg(F.min("least").alias("class_id"))
    classes = ids.join(names, "_class").select(F.col("node").alias("_node"), "_class", "class_id")
    own = F.when(F.col("text").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
    return named.join(classes, "_node", "left").withColumn("class_id", own).select(*[F.col(f"`{c}`") for c in documents.columns], "class_id", "_class")


def _links_across(buckets: DataFrame, groups: DataFrame, texts: DataFrame, frequent, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` that join different components inside a bucket.

    A bucket is dealt into blocks of about BLOCK texts, and each pair of blocks is a
    task of its own, so neither a task's memory nor the rows that move grow with the
    number of pairs. A pair is compared in the first band that it shares.
    """
    placed = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("band", "key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band", "key")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = (placed.join(mixed, ["band", "key"]).withColumn("block", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .select("band", "key", "low", "high", "block", "node", "component", "draws", "bands").join(texts, "node"))

    def run(group: pa.Table) -> pa.Table:
        draws = np.frombuffer(b"".join(group.column("draws").to_pylist()), np.uint16).reshape(-1, DRAWS)
        bands = np.array(group.column("bands").to_pylist())
        node, component = group.column("node").to_pylist(), group.column("component").to_pylist()
        block, band = group.column("block").to_numpy(), group.column("band")[0].as_py()
        between = group.column("low")[0].as_py() != group.column("high")[0].as_py()
        labels = np.unique(np.array(component, object), return_inverse=True)[1]
        shingles, weight, splits = _weighted(group.column("text").combine_chunks(), frequent.value)
        found = []
        for i in range(len(node) - 1):
            later = np.arange(i + 1, len(node))
            later = later[(labels[later] != labels[i]) & ((block[later] != block[i]) | (not between))]
            later = later[(draws[later] == draws[i]).mean(axis=1) >= LEAST_AGREEMENT]
            later = later[~(bands[later, :band] == bands[i, :band]).any(axis=1)]
            if not len(later):
                continue
            own = slice(splits[i], splits[i + 1])
            at = np.concatenate([np.arange(splits[j], splits[j + 1]) for j in later])
            for j in later[_alike(shingles[own], weight[own], shingles[at], weight[at], np.diff(splits)[later], similarity)].tolist():
                if labels[j] != labels[i]:
                    found.append((i, j))
                    labels[labels == labels[j]] = labels[i]
        return pa.table({c: pa.array([node[pair[side]] for pair in found], pa.binary()) for side, c in enumerate(("a", "b"))})

    return dealt.groupBy("band", "key", "low", "high").applyInArrow(run, "a binary, b binary")
