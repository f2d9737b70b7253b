"""Hard negatives for training embeddings: rows of another label that score almost as
high with an anchor as rows of its own label.

Candidates are indexed in cover trees. A further component gives all vectors of a tree
the same norm, so that a high inner product means a short distance. Every node knows how
far its descendants lie at most, which bounds their scores. A search opens the most
promising node first, leaves out nodes that cannot reach a wanted score, and computes the
exact score of every row that it meets.

Trees have a bounded number of rows and are stored, one per row of the index. Anchors
pass over the index in blocks of bounded size.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeloop.llm.stored import stored
from closeloop.session import checkpoint_dir

SCALE = 256
TREE_ROWS = 8192
ANCHORS_AT_ONCE = 1 << 16
PATIENCE = 64  # children without a neighbour in a row, after which the others get no subtree either
SLACK = 1e-6  # for rounding, as a share of the squared norms
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), int(lengths.max(initial=0))))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = np.floor(pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return rows


def _first_copies(rows: np.ndarray, labels: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Rows without the copies that no search can return: equal vectors of one label score
    alike, so that only those with the smallest ids come into question."""
    copy = np.unique(np.column_stack((rows, labels)), axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((ids, copy))
    repeated = np.zeros(len(order), bool)
    repeated[1:] = (copy[order][1:] == copy[order][:-1]) & (ids[order][1:] == ids[order][:-1])
    order = order[~repeated]
    place = np.arange(len(order)) - np.searchsorted(copy[order], copy[order])
    return order[place < most]


def _cover_tree(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order of the rows such that children of a node are neighbours; then for each node
    its first child, the end of its children and the distance of its farthest descendant."""
    squares = np.einsum("ij,ij->i", rows, rows)
    norm = squares.max()
    points = np.column_stack((rows, np.sqrt(norm - squares)))
    n = len(rows)
    order, first, end, radius = [0], np.zeros(n, np.int32), np.zeros(n, np.int32), np.zeros(n)

    def distances(center: int, members: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * norm - 2 * (points[members] @ points[center]), 0))

    members = np.arange(1, n)
    waiting = [(members, distances(0, members))]
    for node in range(n):  # children follow in the order in which their parents came
        rest, far = waiting[node]
        waiting[node] = None
        first[node] = len(order)
        radius[node] = far.max(initial=0)
        lonely = 0
        while len(rest) and lonely < PATIENCE:
            away = distances(rest[0], rest)
            near = away <= radius[node] / 2
            near[0] = False
            order.append(rest[0])
            waiting.append((rest[near], away[near]))
            lonely = 0 if near.any() else lonely + 1
            near[0] = True
            rest = rest[~near]
        order.extend(rest.tolist())
        waiting.extend([(rest[:0], far[:0])] * len(rest))
        end[node] = len(order)
    return np.array(order), first, end, radius


def build_index(vectors: DataFrame, most: int) -> DataFrame:
    """One cover tree per row over all of ``vec_id, label, embedding``. Searches may
    ask for up to ``most`` results."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), TREE_ROWS):
                part = batch.slice(start, TREE_ROWS)
                if size + len(part) > TREE_ROWS:
                    yield _tree(pa.Table.from_batches(held), most + 1)
                    held, size = [], 0
                held.append(part)
                size += len(part)
        if size:
            yield _tree(pa.Table.from_batches(held), most + 1)

    return stored(vectors.mapInArrow(run, "ids binary, labels binary, rows binary, first binary, end binary, radius binary"))


def _tree(part: pa.Table, most: int) -> pa.RecordBatch:
    rows = _matrix(part.column("embedding").combine_chunks())
    labels, ids = part.column("label").to_numpy().astype(np.int64), part.column("vec_id").to_numpy()
    kept = _first_copies(rows, labels, ids, most)
    order, *nodes = _cover_tree(rows[kept])
    kept = kept[order]
    return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (ids[kept], labels[kept], rows[kept], *nodes)],
                                      names=["ids", "labels", "rows", "first", "end", "radius"])


class _Search:
    """Best rows for each anchor and window of scores, over any number of trees."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray, most: int, same: bool):
        self.ids, self.labels, self.rows, self.high, self.most, self.same = ids, labels, rows, high, most, same
        self.least = low.copy()  # a lower score is of no use
        self.found = np.full((*low.shape, most), -np.inf)
        self.found_ids = np.zeros((*low.shape, most), np.int64)

    def add(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, first: np.ndarray, end: np.ndarray, radius: np.ndarray) -> None:
        norm = np.einsum("ij,ij->i", rows, rows).max()
        width = min(rows.shape[1], self.rows.shape[1])  # missing components are zeros
        rows, anchors = np.ascontiguousarray(rows[:, :width]), np.ascontiguousarray(self.rows[:, :width])
        squares = np.einsum("ij,ij->i", self.rows, self.rows) + norm
        inner = end > first
        for a, anchor in enumerate(anchors):
            open_nodes = [(-np.inf, 0, 1)]
            while open_nodes:
                bound, start, stop = heapq.heappop(open_nodes)
                if -bound < self.least[a].min(initial=np.inf):
                    break
                scores = rows[start:stop] @ anchor
                fits = (labels[start:stop] == self.labels[a]) == self.same
                if self.same:
                    fits &= ids[start:stop] != self.ids[a]
                for w in range(len(self.high[a])):
                    hit = np.flatnonzero(fits & (scores >= self.least[a, w]) & (scores <= self.high[a, w]))
                    if len(hit):
                        self._keep(a, w, scores[hit], ids[start:stop][hit])
                nodes = np.flatnonzero(inner[start:stop])
                if len(nodes):
                    away = np.sqrt(np.maximum(squares[a] - 2 * scores[nodes], 0))
                    reach = radius[start:stop][nodes]
                    highest = (squares[a] * (1 + SLACK) - np.maximum(away - reach, 0) ** 2) / 2
                    lowest = (squares[a] * (1 - SLACK) - (away + reach) ** 2) / 2
                    useful = ((highest[:, None] >= self.least[a]) & (lowest[:, None] <= self.high[a])).any(axis=1)
                    for h, node in zip(highest[useful].tolist(), (nodes[useful] + start).tolist()):
                        heapq.heappush(open_nodes, (-h, int(first[node]), int(end[node])))

    def _keep(self, a: int, w: int, scores: np.ndarray, ids: np.ndarray) -> None:
        known = self.found[a, w] > -np.inf
        scores, ids = np.concatenate((self.found[a, w][known], scores)), np.concatenate((self.found_ids[a, w][known], ids))
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        new = np.concatenate(([True], (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])))
        scores, ids = scores[new][: self.most], ids[new][: self.most]
        self.found[a, w, : len(scores)], self.found_ids[a, w, : len(ids)] = scores, ids
        if len(scores) == self.most:
            self.least[a, w] = max(self.least[a, w], scores[-1])

    def rows_found(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.found > -np.inf)
        columns = anchor.astype(np.int32), window.astype(np.int32), self.found_ids[anchor, window, place], self.found[anchor, window, place].astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "window", "id", "score"])


def _search(index: DataFrame, anchors: tuple[np.ndarray, ...], low: np.ndarray, high: np.ndarray, most: int, same: bool) -> DataFrame:
    """``anchor, window, rank, id, score`` over all trees. ``anchor`` is a position in the block."""
    shared = index.sparkSession.sparkContext.broadcast((*anchors, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(*shared.value, most, same)
        for batch in batches:
            for tree in batch.to_pylist():
                ids, labels, first, end = (np.frombuffer(tree[c], t) for c, t in (("ids", np.int64), ("labels", np.int64), ("first", np.int32), ("end", np.int32)))
                search.add(ids, labels, np.frombuffer(tree["rows"]).reshape(len(ids), -1), first, end, np.frombuffer(tree["radius"]))
        yield search.rows_found()

    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    found = index.mapInArrow(run, "anchor int, window int, id long, score long").distinct()
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, window: tuple[int, int] = (80, 100)) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives``.

    Components are multiplied by ``SCALE`` and rounded down, and a score is the inner
    product, exact up to 2^53. Positives are the other rows of the anchor's label with
    the highest scores, negatives rows of other labels whose score lies between the
    percentages in ``window`` of the positive's. Ties go to the smaller ``vec_id``.

    Rows without an id, a label or a vector, or with a null or non-finite component, take
    no part. Shorter vectors count as filled up with zeros, and equal rows as one.
    Returns ``anchor_id, positive_id, rank`` (of the negative, from 1), ``negative_id,
    positive_score, negative_score``.
    """
    spark = vectors.sparkSession
    usable = (vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")
              .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))))
    columns = ["vec_id", "label", "embedding"]
    index = build_index(usable.select(columns), max(positives, negatives))
    chosen = stored(usable.where(anchors).select(columns).distinct())
    blocks = chosen.count() // ANCHORS_AT_ONCE + 1
    results = f"{checkpoint_dir(spark)}/hard-negatives-{uuid.uuid4().hex}"
    for b in range(blocks):
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow()
        ids = block.column("vec_id").to_numpy()
        own = ids, block.column("label").to_numpy().astype(np.int64), _matrix(block.column("embedding").combine_chunks())
        anywhere = np.full((len(ids), 1), np.inf)
        like = _search(index, own, -anywhere, anywhere, positives, same=True).select("anchor", "rank", "id", "score").toArrow()
        at = like.column("anchor").to_numpy(), like.column("rank").to_numpy() - 1
        score, positive = np.full((len(ids), positives), np.nan), np.zeros((len(ids), positives), np.int64)
        score[at], positive[at] = like.column("score").to_numpy(), like.column("id").to_numpy()
        # Without a positive the bounds are no numbers, and no score lies between them.
        low, high = np.ceil(window[0] * score / 100), np.floor(window[1] * score / 100)
        found = _search(index, own, np.where(low <= high, low, np.inf), high, negatives, same=False)
        pairs = pa.table({"anchor": np.repeat(np.arange(len(ids), dtype=np.int32), positives), "window": np.tile(np.arange(positives, dtype=np.int32), len(ids)),
                          "anchor_id": np.repeat(ids, positives), "positive_id": positive.ravel(), "positive_score": np.nan_to_num(score.ravel()).astype(np.int64)})
        (found.join(spark.createDataFrame(pairs), ["anchor", "window"])
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(results))
    return spark.read.schema(RESULT).parquet(results)
