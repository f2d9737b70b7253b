"""Data-quality audits: raw keys before a build, mart grain after it, and the
deal ids typed by hand on PSA workspaces.

Each audit is a handful of global aggregations; no audit pulls rows to the
driver, and each per-table result is one partially aggregated row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeloop.functions.numeric import count_where
from closeloop.plans.star import Star
from closeloop.sources.raw import RawTables
from closeloop.sources.schemas import DELETE_FLAGS, RAW_TABLES


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of a whole row, which stand for it in comparisons.

    Hashing skips NULLs, so which columns are NULL is hashed too: a value that moves
    to a NULL column beside it makes another row."""
    row = [F.col(c) for c in df.columns] + [F.col(c).isNull() for c in df.columns]
    return [F.xxhash64(F.lit(seed), *row).alias(f"_row{seed}") for seed in (1, 2)]


def source_key_audit(raw: RawTables, tables: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Per raw table: rows, distinct and NULL ids, repeated ids, exact copies
    and soft-delete flag counts.

    Each table is read once. Its rows are shuffled as id, flag and a 128-bit
    fingerprint, so their width does not matter. Copies are told by id and fingerprint."""
    parts = []
    for name in tables:
        df = raw.table(name)
        flag = F.col(DELETE_FLAGS[name]) if DELETE_FLAGS[name] else F.lit(False)
        n = F.col("_n")
        different = (df.select("id", flag.alias("_flag"), *row_fingerprint(df))
                     .groupBy("id", "_flag", "_row1", "_row2").agg(F.count(F.lit(1)).alias("_n")))
        per_id = different.groupBy("id").agg(
            F.sum(n).alias("_n"), F.sum(n - 1).alias("_copies"),
            F.sum(F.when(F.col("_flag"), n)).alias("_deleted"), F.sum(F.when(F.col("_flag").isNull(), n)).alias("_unflagged"))
        no_id = F.col("id").isNull()

        def total(column: Column) -> Column:
            return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

        parts.append(per_id.agg(
            total(n).alias("row_count"), F.count("id").alias("distinct_ids"), total(F.when(no_id, n)).alias("null_ids"),
            total(F.when(~no_id, n - 1)).alias("repeated_id_rows"), total(F.col("_copies")).alias("exact_copy_rows"),
            total(F.col("_deleted")).alias("deleted_rows"), total(F.col("_unflagged")).alias("null_flag_rows"),
        ).select(F.lit(name).alias("table_name"), "*"))
    return _union_all(parts)


def cross_system_link_audit(star: Star) -> DataFrame:
    """Classify the deal id typed on each live workspace: no link, exact match
    to a staged deal, the 15-character short form of one, or a miss."""
    spark = star.spark
    ws = star.stg_workspace.select("workspace_id", F.col("linked_opportunity_id").alias("link"))
    deals = star.stg_opportunity.select(F.col("opportunity_id").alias("_deal"))
    shorts = star.stg_opportunity.select(F.substring("opportunity_id", 1, 15).alias("_short")).distinct()
    linked = ws.where(F.col("link").isNotNull())  # the others would all meet in one task
    j = linked.join(deals, linked["link"] == deals["_deal"], "left")
    j = j.join(shorts, (j["link"] == shorts["_short"]) & (F.length("link") == 15), "left")
    outcome = (
        F.when(F.col("_deal").isNotNull(), F.lit("matched"))
        .when(F.col("_short").isNotNull(), F.lit("short_id"))
        .otherwise(F.lit("unmatched"))
    )
    classified = j.select(outcome.alias("outcome"), "link")
    # One shuffle on (outcome, link) with map-side partial counts, so a hot
    # link value never piles up in one
    # task; the per-outcome fold then runs over the pre-counted groups.
    per_link = classified.groupBy("outcome", "link").agg(F.count(F.lit(1)).alias("_n"))
    per_outcome = per_link.groupBy("outcome").agg(
        F.sum("_n").alias("workspaces"),
        count_where((F.col("outcome") == "matched") & (F.col("_n") >= 2)).alias("_multi"),
    ).unionByName(ws.agg(F.lit("no_link").alias("outcome"), count_where(F.col("link").isNull()).alias("workspaces"),
                         F.lit(0).cast("bigint").alias("_multi")))
    names = spark.createDataFrame(
        [("no_link", 0), ("matched", 1), ("short_id", 2), ("unmatched", 3)], "outcome string, _o int"
    )
    out = names.join(per_outcome, "outcome", "left")
    return out.orderBy("_o").select(
        "outcome",
        F.coalesce("workspaces", F.lit(0)).cast("bigint").alias("workspaces"),
        F.coalesce("_multi", F.lit(0)).cast("bigint").alias("deals_with_two_or_more"),
    )


def mart_grain_check(star: Star) -> DataFrame:
    """Check the declared grain: fact rows = sum over deals of max(1, linked
    live workspaces); one fact deal per staged deal; unique dimension keys."""
    ws_links = (
        star.stg_workspace.where(F.col("linked_opportunity_id").isNotNull())
        .groupBy(F.col("linked_opportunity_id").alias("_link")).agg(F.count(F.lit(1)).alias("_n"))
    )
    deals = star.stg_opportunity.select("opportunity_id")
    per_deal = deals.join(ws_links, deals["opportunity_id"] == ws_links["_link"], "left")
    expected = per_deal.agg(
        F.sum(F.greatest(F.lit(1), F.coalesce("_n", F.lit(0)))).alias("fact_rows"),
        F.count(F.lit(1)).alias("fact_deals"),
    )
    star = star.without_measures  # keys only
    fact = star.fact_deal_delivery.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("opportunity_id").alias("fact_deals"),
    )
    # Each source is aggregated once into one row, then stacked long as
    # (check_name, kind, value) rows; no source is computed twice.
    parts = [
        expected.selectExpr("stack(2, 'fact_rows', 'expected', fact_rows, "
                            "'fact_deals', 'expected', fact_deals) AS (check_name, kind, value)"),
        fact.selectExpr("stack(2, 'fact_rows', 'actual', fact_rows, "
                        "'fact_deals', 'actual', fact_deals) AS (check_name, kind, value)"),
    ]
    order = ["fact_rows", "fact_deals"]
    for check, mart, key in (
        ("dim_customer_key", "dim_customer", "account_id"),
        ("dim_product_key", "dim_product", "product_id"),
        ("dim_project_key", "dim_project", "workspace_id"),
        ("dim_user_key", "dim_user", "sf_user_id"),
    ):
        m = star.mart(mart).where(F.col(key).isNotNull())
        counts = m.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys"))
        parts.append(counts.selectExpr(f"stack(2, '{check}', 'expected', rows, "
                                       f"'{check}', 'actual', keys) AS (check_name, kind, value)"))
        order.append(check)
    long = _union_all(parts)
    folded = long.groupBy("check_name").agg(
        F.max(F.when(F.col("kind") == "expected", F.col("value"))).cast("bigint").alias("expected"),
        F.max(F.when(F.col("kind") == "actual", F.col("value"))).cast("bigint").alias("actual"),
    )
    rank = F.lit(None).cast("int")
    for i, c in enumerate(order):
        rank = F.when(F.col("check_name") == c, F.lit(i)).otherwise(rank)
    return folded.orderBy(rank).select(
        "check_name", "expected", "actual",
        F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)).alias("passed"),
    )

