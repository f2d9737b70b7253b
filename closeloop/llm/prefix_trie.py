"""Trie of the openings that conversations share.

Each node is a sequence of first turns. It tells how many conversations begin with it
and how many bytes a cache or a packed training set saves by holding it once.

Conversations are cut into blocks of a few turns. Equal blocks after equal beginnings are
counted as one first, whatever number of conversations has them. A block is then opened
turn by turn, and turns of different blocks are compared only where several blocks
follow the same beginning.

No step walks the tree. A node is represented by its member with the smallest id, and a
conversation represents every node from some depth on. So sums over subtrees become sums
over members, and a chain of any depth takes the same few joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeloop.llm.stored import stored

BLOCK_TURNS = 4
IDS_AT_ONCE = 4096  # of a list of conversations, joined in one row


def _turn_blocks(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``conv_id, steps``: the turns of each block with the digests of the beginnings
    that they end (x, y) and follow (px, py), and the bytes before them; and
    ``conv_id, x, y, total`` for each whole conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.octet_length(text).cast("long").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = said.withColumn("depth", F.row_number().over(order).cast("long"))
    order = Window.partitionBy("conv_id").orderBy("depth")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # Hashes of turns with their depth add up to that of the whole beginning, in any grouping.
    placed = placed.withColumns({
        "x": F.bit_xor(F.xxhash64("depth", "a", "b")).over(so_far), "y": F.bit_xor(F.xxhash64("b", "a", "depth")).over(so_far),
        "before": F.sum("bytes").over(so_far) - F.col("bytes")})
    placed = placed.withColumns({"px": F.lag("x", 1, 0).over(order), "py": F.lag("y", 1, 0).over(order)})
    step = F.struct("depth", "x", "y", "px", "py", "before")
    blocks = stored(placed.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block"))
                    .agg(F.array_sort(F.collect_list(step)).alias("steps"), F.sum("bytes").alias("bytes")))
    last = F.max_by(F.element_at("steps", -1), "block")
    whole = blocks.groupBy("conv_id").agg(last.alias("last"), F.sum("bytes").alias("total")).select("conv_id", "last.x", "last.y", "total")
    return blocks.select("conv_id", "steps"), whole


def _nodes(blocks: DataFrame) -> DataFrame:
    """``depth, x, y, px, py, before`` of every node but the root, with the number of its
    members, the smallest of them and the sums of their ``shared`` and ``leaf``."""
    first, last = F.col("steps")[0], F.element_at("steps", -1)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "shared", "leaf")]
    equal = (blocks.withColumns({"n_convs": F.lit(1), "least": F.struct("conv_id", "shared")}).groupBy(last["x"].alias("x"), last["y"].alias("y"))
             .agg(F.any_value("steps").alias("steps"), F.min("least").alias("least"), *sums))
    equal = equal.select("steps", "least", "n_convs", "shared", "leaf", first["depth"].alias("start"), first["px"].alias("px"), first["py"].alias("py"))
    # First blocks all follow the root, so they need no look at their siblings.
    follow = equal.where("start > 1")
    alone = follow.groupBy("px", "py").agg(F.count("*").alias("n")).where("n = 1").select("px", "py", F.lit(True).alias("alone"))
    follow = follow.join(alone, ["px", "py"], "left").select("steps", "least", "n_convs", "shared", "leaf", F.col("alone").isNotNull().alias("alone"))
    kept = ["least", "n_convs", "shared", "leaf"]
    turn = [F.col(f"step.{c}") for c in ("depth", "x", "y", "px", "py", "before")]

    def opened(found: DataFrame) -> DataFrame:
        return found.select(*kept, F.explode("steps").alias("step")).select(*turn, *kept)

    apart = opened(equal.where("start = 1").select("steps", *kept).union(follow.where("NOT alone").select("steps", *kept)))
    merged = apart.groupBy("depth", "x", "y", "px", "py", "before").agg(F.min("least").alias("least"), *sums)
    return merged.select(*[c.name for c in apart.schema]).union(opened(follow.where("alone")))


def _id_digests(ends: DataFrame) -> DataFrame:
    """``x, y, ends_sha256``: SHA-256 of the conversation ids that end at a node, ascending
    and joined by commas. A task reads a long list piece by piece."""
    pieces = (ends.groupBy("x", "y", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids"))):
                if (x, y) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (x, y), hashlib.sha256()
                digest.update(ids.encode())
            yield _digest_rows(done)
        if node:
            yield _digest_rows([(*node, digest.hexdigest())])

    return pieces.repartition("x", "y").sortWithinPartitions("x", "y", "piece").mapInArrow(run, "x long, y long, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    x, y, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(digest, pa.string())], names=["x", "y", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` has ``conv_id`` (a whole number), ``turn, role, text``; ``conversations``
    may list further ``conv_id`` that have no turns. Turns are equal if role and text are;
    null counts as empty. Turns are ordered by ``turn``, null first, and rows with the
    same number by content; repeated rows are turns of their own. Rows without a
    conversation are ignored, and without any conversation the result is empty.

    Returns ``conv_id`` (smallest member), ``depth, parent_conv_id, n_convs`` (members),
    ``n_children, n_leaves`` (childless nodes below, or the node itself), ``saved_bytes``
    (text bytes that the subtree holds once instead of once per member) and
    ``ends_sha256`` (of the ids of members that end here).
    """
    blocks, whole = _turn_blocks(turns)
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(whole, "conv_id", "left_anti")
        whole = whole.union(silent.select("conv_id", F.lit(0), F.lit(0), F.lit(0)))
    whole = stored(whole)
    shape = stored(_nodes(blocks.withColumns({"shared": F.lit(0), "leaf": F.lit(0)})).select("depth", "x", "y", "px", "py", "before", "least.conv_id"))
    children = shape.groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.count("*").alias("n_children"))

    # A conversation shares what comes before the first node that it represents, or all of it.
    own = (shape.join(children, ["x", "y"], "left").groupBy("conv_id")
           .agg(F.min("before").alias("before"), F.max(F.col("n_children").isNull().cast("int")).alias("leaf")))
    measured = stored(whole.join(own, "conv_id", "left").select("conv_id", F.coalesce("before", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")))
    root = (measured.groupBy().agg(F.count("*").alias("n_convs"), F.min(F.struct("conv_id", "shared")).alias("least"), F.sum("shared").alias("shared"), F.sum("leaf").alias("leaf"))
            .where("n_convs > 0").select(*[F.lit(v).cast("long").alias(c) for c, v in (("depth", 0), ("x", 0), ("y", 0), ("px", None), ("py", None), ("before", 0))],
                                         "least", "n_convs", "shared", "leaf"))
    nodes = stored(_nodes(blocks.join(measured, "conv_id")).union(root))
    parents = nodes.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("least.conv_id").alias("parent_conv_id"))
    found = nodes.join(children, ["x", "y"], "left").join(_id_digests(whole), ["x", "y"], "left").join(parents, ["px", "py"], "left")
    saved = F.col("shared") - F.col("least.shared") - (F.col("n_convs") - 1) * F.col("before")
    return found.select("least.conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                        # Only where nobody says anything is the root a leaf.
                        F.greatest("leaf", F.lit(1)).cast("long").alias("n_leaves"), saved.alias("saved_bytes"),
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
