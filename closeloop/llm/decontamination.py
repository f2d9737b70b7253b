"""Benchmark passages inside training documents.

A passage is a window of consecutive words of a benchmark item. This is a set
join for full containment: every shingle of a window has to occur in a document
that holds the window, so one shingle of each window is enough to find all
candidates, and the rarest one gives the fewest. Each candidate is then placed by
the shingle's position, bounded by the document's ends, and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closeloop.llm.texts import ALNUM_WORDS, chunks, mix, shingle_hashes, word_hashes

WINDOW = 13
SHINGLE = 3
BLOCK_BYTES = 16 << 20


def _occurrences(words: np.ndarray, splits: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of exactly ``width`` words and the positions of their first words."""
    found, own = shingle_hashes(words, splits, width)
    at = np.arange(len(found)) + np.repeat(splits[:-1] - own[:-1], np.diff(own))
    full = np.repeat(np.diff(splits) >= width, np.diff(own))
    return found[full], at[full]


class _Windows:
    """All different windows of some benchmark items: first word and length of each, the
    items that have it, and for each shingle width the windows that use it."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.names = [i or "" for i, _ in items]
        self.words, splits = word_hashes(pa.array([t for _, t in items], pa.string()), ALNUM_WORDS)
        sizes = np.diff(splits)
        counts = np.where(sizes >= window, sizes - window + 1, np.minimum(sizes, 1))
        item = np.repeat(np.arange(len(items)), counts)
        first = splits[item] + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        length = np.minimum(sizes, window)[item]
        content = length.astype(np.uint64)
        for j in range(window):
            inside = j < length
            content[inside] = mix(content[inside] ^ self.words[first[inside] + j])
        # Short answers such as "yes" are one window, however many items consist of them.
        chosen, group = np.unique(content, return_index=True, return_inverse=True)[1:]
        self.first, self.length = first[chosen], length[chosen]
        order = np.argsort(group, kind="stable")
        self.owners, self.owners_at = item[order], np.searchsorted(group[order], np.arange(len(chosen) + 1))
        self.splits = splits
        self.widths = sorted(set(np.minimum(self.length, SHINGLE).tolist()))

    def shingles(self, width: int) -> np.ndarray:
        return np.unique(_occurrences(self.words, self.splits, width)[0])

    def index(self, frequency: dict[int, dict[int, int]]) -> None:
        """Choose the rarest shingle of every window, by document frequency."""
        self.prefix = {}
        for width in self.widths:
            found, at = _occurrences(self.words, self.splits, width)
            rarity = np.full(len(self.words) + WINDOW, np.iinfo(np.int64).max)
            key = np.zeros(len(self.words) + WINDOW, np.uint64)
            seen = frequency.get(width, {})
            rarity[at], key[at] = [seen.get(int(s), 0) for s in found.view(np.int64)], found
            own = np.flatnonzero(np.minimum(self.length, SHINGLE) == width)
            best = self.first[own].copy()
            for step in range(1, int((self.length[own] - width).max()) + 1):
                there = self.first[own] + step
                better = (step <= self.length[own] - width) & (rarity[np.minimum(there, len(rarity) - 1)] < rarity[best])
                best[better] = there[better]
            order = np.argsort(key[best])
            self.prefix[width] = (key[best][order], own[order], (best - self.first[own])[order])


def _shingle_frequency(documents: DataFrame, windows: _Windows) -> dict[int, dict[int, int]]:
    """How often each benchmark shingle occurs in the documents; the result is as
    large as the block of the benchmark, whatever the documents hold."""
    wanted = {width: windows.shingles(width) for width in windows.widths}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {width: np.zeros(len(keys), np.int64) for width, keys in wanted.items()}
        for batch in batches:
            for a, b in chunks(batch.column(0)):
                words, splits = word_hashes(batch.column(0).slice(a, b - a), ALNUM_WORDS)
                for width, keys in wanted.items():
                    found = _occurrences(words, splits, width)[0]
                    at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                    totals[width] += np.bincount(at[keys[at] == found], minlength=len(keys))
        for width, total in totals.items():
            some = total > 0
            yield pa.RecordBatch.from_arrays([pa.array(np.full(some.sum(), width, np.int32)), pa.array(wanted[width][some].view(np.int64)),
                                              pa.array(total[some])], names=["width", "shingle", "n"])

    found = (documents.select("text").mapInArrow(run, "width int, shingle long, n long")
             .groupBy("width", "shingle").agg(F.sum("n").alias("n")).toPandas())
    return {int(w): dict(zip(own["shingle"].tolist(), own["n"].tolist())) for w, own in found.groupby("width")}


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark in blocks of bounded size, of which one is held at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        size += len(row[1] or "")
        if size > BLOCK_BYTES and block:
            yield block
            block, size = [], len(row[1] or "")
        block.append(tuple(row))
    yield block


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each document ``n_words``, ``hit_words`` (positions of the words that
    lie in a benchmark passage, ascending) and ``item_ids`` (the items concerned,
    as sorted strings).

    An item with fewer words than a window is one window; null, empty and wordless
    texts match nothing. A null item_id reads as an empty string, and repeated ids
    count once. Columns with the added names are replaced. The benchmark reaches the
    tasks in blocks of bounded size, one pass over the documents for each.
    """
    out = documents.drop("n_words", "hit_words", "item_ids")
    added = [T.StructField("n_words", T.LongType()), T.StructField("hit_words", T.ArrayType(T.LongType(), False)),
             T.StructField("item_ids", T.ArrayType(T.StringType(), False))]
    schema = T.StructType([*out.schema.fields, *added])
    for items in _blocks(benchmark):
        windows = _Windows(items, window)
        windows.index(_shingle_frequency(documents, windows))
        out = out.mapInArrow(_marker(documents.sparkSession.sparkContext.broadcast(windows)), schema)
    return out


def _marker(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                yield _mark(batch.slice(a, b - a), shared.value)

    return run


def _mark(part: pa.RecordBatch, windows: _Windows) -> pa.RecordBatch:
    words, splits = word_hashes(part.column("text"), ALNUM_WORDS)
    cover = np.zeros(len(words) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    for width, (keys, window, offset) in windows.prefix.items():
        found, at = _occurrences(words, splits, width)
        low = np.searchsorted(keys, found)
        hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == found)
        low, at = low[hit], at[hit]
        n = np.searchsorted(keys, found[hit], "right") - low
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        own, first = window[entry], np.repeat(at, n) - offset[entry]
        text = np.repeat(np.searchsorted(splits, at, "right") - 1, n)
        fits = (first >= splits[text]) & (first + windows.length[own] <= splits[text + 1])
        own, first, text = own[fits], first[fits], text[fits]
        for j in range(int(windows.length[own].max(initial=0))):
            inside = j < windows.length[own]
            same = ~inside | (words[np.minimum(first + j, len(words) - 1)] == windows.words[np.minimum(windows.first[own] + j, len(windows.words) - 1)])
            own, first, text = own[same], first[same], text[same]
        np.add.at(cover, first, 1)
        np.add.at(cover, first + windows.length[own], -1)
        pairs.append(np.unique(np.stack((text, own), axis=1), axis=0))
    hits = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
    owner = np.searchsorted(splits, hits, "right") - 1
    positions = np.split(hits - splits[owner], np.searchsorted(owner, np.arange(1, len(part))))
    items: list[set[str]] = [set() for _ in range(len(part))]
    for text, own in np.concatenate(pairs).tolist():
        items[text].update(windows.names[item] for item in windows.owners[windows.owners_at[own]: windows.owners_at[own + 1]])
    if "hit_words" in part.schema.names:  # an earlier block of the benchmark was here
        positions = [np.union1d(p, q) for p, q in zip(positions, part.column("hit_words").to_pylist())]
        items = [s.union(t) for s, t in zip(items, part.column("item_ids").to_pylist())]
        part = part.select([n for n in part.schema.names if n not in ("n_words", "hit_words", "item_ids")])
    ends = pa.array(np.cumsum([0, *map(len, positions)]), pa.int32())
    flat = np.concatenate(positions).astype(np.int64)
    return pa.RecordBatch.from_arrays(
        [*part.columns, pa.array(np.diff(splits)), pa.ListArray.from_arrays(ends, pa.array(flat)),
         pa.array([sorted(s) for s in items], pa.list_(pa.string()))],
        names=[*part.schema.names, "n_words", "hit_words", "item_ids"])


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated when at least a twentieth of its words lie in
    benchmark passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
