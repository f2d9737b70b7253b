"""Balanced shards of a corpus in which equal texts stay together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 18
SLOT_CELLS = 4096


def greedy_cuts(sizes: np.ndarray, capacity: int, shards: int) -> np.ndarray | None:
    """Where shards end when each takes groups in order until the next one would
    exceed the capacity; None if groups are left over."""
    total = np.concatenate(([0], np.cumsum(sizes)))
    cuts = [0]
    for _ in range(shards):
        cuts.append(int(np.searchsorted(total, total[cuts[-1]] + capacity, "right")) - 1)
    return np.array(cuts[1:]) if cuts[-1] == len(sizes) else None


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """End positions of contiguous shards whose largest is as small as it can be."""
    low = max(int(sizes.max(initial=0)), -(-int(sizes.sum()) // shards))
    high = low + int(sizes.max(initial=0))
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(sizes, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return greedy_cuts(sizes, low, shards)


def assign_shards(documents: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot`` (0, 1, ...
    within each shard).

    Texts are ordered by a hash. Its upper bits name one of CELLS cells, the atomic
    groups: equal texts always share a cell. The cells' sizes, a fixed number of
    integers, are cut into contiguous shards by binary search for the least capacity
    that a greedy pass can keep. Null texts count as empty. With fewer groups than
    shards, some shards stay empty. Columns with the added names are replaced.
    """
    hashed = F.xxhash64(F.coalesce("text", F.lit("")))
    cell = F.shiftrightunsigned(hashed, 64 - (CELLS.bit_length() - 1)).cast("int")
    sized = (documents.drop("size", "shard", "slot")
             .withColumn("size", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")).withColumn("_cell", cell))
    found = sized.groupBy("_cell").agg(F.sum("size").alias("size")).toPandas()
    sizes = np.zeros(CELLS, np.int64)
    sizes[found["_cell"].to_numpy(np.int64)] = found["size"].to_numpy(np.int64)
    ends = minimax_cuts(sizes, shards).tolist()
    shard = sum(((F.col("_cell") >= end).cast("int") for end in ends[:-1]), F.lit(0))
    # Slots: rows are counted by cells of doc_id within each shard, then numbered inside each cell.
    placed = sized.withColumn("shard", shard).withColumn("_at", F.pmod(F.xxhash64("doc_id", hashed), F.lit(SLOT_CELLS)).cast("int")).drop("_cell")
    before = Window.partitionBy("shard").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_at").agg(F.count("*").alias("n"))
               .select("shard", "_at", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("shard", "_at").orderBy("doc_id")
    return (placed.withColumn("_row", F.row_number().over(inside)).join(offsets, ["shard", "_at"])
            .withColumn("slot", (F.col("_before") + F.col("_row") - 1).cast("long")).drop("_before", "_row", "_at"))
