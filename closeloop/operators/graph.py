"""Walking parent links to the top of a hierarchy, distributed.

Accounts point to parent accounts and CRM users to managers; both link sets
are dirty (dangling links, loops). :func:`walk_to_top` resolves every node's
top ancestor by *pointer doubling*: each round joins every unresolved node to
the node its pointer reaches and doubles the distance the pointer covers, so a
chain of depth d resolves in about log2(d) rounds of ordinary DataFrame joins.
Nodes on a loop (or leading into one) never reach a top and are reported as
such. No round collects rows to the driver; the driver only counts the
unresolved nodes to decide whether another round can still resolve one.
Each round's state is checkpointed to the session's checkpoint folder so the
lineage stays one round deep and a lost executor recomputes only that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeloop.session import checkpoint_dir


def walk_to_top(nodes: DataFrame, id_col: str, next_col: str) -> DataFrame:
    """Resolve each node's top ancestor.

    ``nodes`` has one row per node: its id and ``next``, the id of the node
    its walk steps to, or NULL when the walk stops there (the node is a top).
    ``next`` must be NULL or the id of a row in ``nodes``.

    Returns ``(id, top_id, depth, in_loop)``: the last node reached, the number
    of steps, and whether the walk revisits a node (then top and depth are
    NULL).
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    state = nodes.select(
        F.col(id_col).alias("id"),
        # For a resolved node: top and depth. For a pending node: the node
        # ``jump`` is ``dist`` steps ahead.
        F.when(F.col(next_col).isNull(), F.col(id_col)).alias("top"),
        F.when(F.col(next_col).isNull(), F.lit(0)).alias("depth"),
        F.col(next_col).alias("jump"),
        F.when(F.col(next_col).isNotNull(), F.lit(1)).alias("dist"),
    ).checkpoint()

    covered = 1  # every pending node's pointer covers this many steps
    bound = None  # no unresolved non-loop node can be deeper than this
    while True:
        pending = state.where(F.col("top").isNull()).count()
        if pending == 0:
            break
        # A pending non-loop node at depth d has d - covered pending
        # ancestors-or-self, so d <= pending + covered.
        bound = pending + covered if bound is None else min(bound, pending + covered)
        if covered >= bound:
            break
        ahead = state.select(
            F.col("id").alias("b_id"), F.col("top").alias("b_top"), F.col("depth").alias("b_depth"),
            F.col("jump").alias("b_jump"), F.col("dist").alias("b_dist"),
        )
        done = state.where(F.col("top").isNotNull())
        moved = state.where(F.col("top").isNull()).join(ahead, F.col("jump") == F.col("b_id"), "left")
        resolved = F.col("b_top").isNotNull()
        moved = moved.select(
            "id",
            F.when(resolved, F.col("b_top")).alias("top"),
            F.when(resolved, F.col("dist") + F.col("b_depth")).alias("depth"),
            F.when(~resolved, F.col("b_jump")).alias("jump"),
            F.when(~resolved, F.col("dist") + F.col("b_dist")).alias("dist"),
        )
        state = done.unionByName(moved).checkpoint()
        covered *= 2

    resolved = F.col("top").isNotNull()
    return state.select(
        F.col("id"),
        F.col("top").alias("top_id"),
        F.col("depth").cast("int").alias("depth"),
        (~resolved).alias("in_loop"),
    )


def _loops(links: DataFrame) -> DataFrame:
    """``(id, loop)`` for the nodes on a loop of ``(id, next)`` links; a loop is named
    by its least id. A pointer that has covered as many steps as there are nodes left
    can only point into a loop."""
    state = links.where("next IS NOT NULL").select("id", F.col("next").alias("jump"), F.col("id").alias("least")).checkpoint()
    covered, bound = 1, None
    while pending := state.count():
        bound = min(bound or pending + covered, pending + covered)
        if covered >= bound:
            break
        ahead = state.select(F.col("id").alias("jump"), F.col("jump").alias("further"), F.col("least").alias("other"))
        state = state.join(ahead, "jump").select("id", F.col("further").alias("jump"), F.least("least", "other").alias("least")).checkpoint()
        covered *= 2
    return state.join(state.select(F.col("jump").alias("id")).distinct(), "id").select("id", F.col("least").alias("loop"))


def totals_below(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over each node and all nodes whose links lead to it.

    ``nodes`` has one row per ``id``, with ``next`` as in :func:`walk_to_top`. The nodes
    of a loop lead to each other, so they count as one and share its totals. In each
    round a node passes the total of the levels it has covered to the node its pointer
    reaches, and the pointer doubles its distance: rows stay one per node, and the
    number of rounds is the logarithm of the depth.
    """
    checkpoint_dir(nodes.sparkSession)
    loops = _loops(nodes.select("id", "next"))
    named = nodes.join(loops, "id", "left").withColumn("group", F.coalesce("loop", "id")).checkpoint()
    above = named.select(F.col("id").alias("next"), F.col("group").alias("jump"))
    sums = [F.sum(v).alias(v) for v in values]
    state = (named.join(above, "next", "left").groupBy("group")
             .agg(F.max(F.when(F.col("loop").isNull(), F.col("jump"))).alias("jump"), *sums).checkpoint())
    while not state.where("jump IS NOT NULL").isEmpty():
        ahead = state.select(F.col("group").alias("jump"), F.col("jump").alias("further"))
        passed = state.where("jump IS NOT NULL").select(F.col("jump").alias("group"), *values)
        total = state.select("group", *values).unionByName(passed).groupBy("group").agg(*sums)
        state = state.select("group", "jump").join(ahead, "jump", "left").select("group", F.col("further").alias("jump")).join(total, "group").checkpoint()
    return named.select("id", "group").join(state, "group").select("id", *values)
