"""Sketch-based estimates for dashboards over very large tables.

Both estimates are mergeable sketches that Spark aggregates partially on
every executor, so their cost per group is a fixed-size buffer instead of a
shuffle of the group's raw values: HyperLogLog++ for distinct people per
workspace and a Greenwald-Khanna summary for deal-size quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The distinct-count sketch keeps 2^12 registers per group and counts small teams
# one by one; the error of large ones stays well within 15%.
CONTRIBUTOR_PRECISION = 12

# Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def approx_unique_contributors(entries: DataFrame, precision: int = CONTRIBUTOR_PRECISION) -> DataFrame:
    return entries.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("exact_entries"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", precision)).cast("bigint").alias("approx_contributors"),
    )


def approx_deal_size_quantiles(deals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    agg = (
        deals.where(F.col("amount").isNotNull())
        .groupBy("opportunity_type")
        .agg(F.count(F.lit(1)).alias("deals"), q.alias("_q"))
    )
    return agg.select(
        "opportunity_type",
        "deals",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50_amount"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90_amount"),
    )
