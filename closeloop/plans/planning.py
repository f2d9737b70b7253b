"""Reports for sales and delivery planning: stage velocity, quota attainment and
budget burn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeloop.functions import numeric as N
from closeloop.functions.numeric import count_where
from closeloop.sources.raw import live


def deal_stage_velocity(deals: DataFrame) -> DataFrame:
    days = F.datediff("close_date", F.to_date("created_date"))
    known = F.count("push_count")
    return deals.groupBy("stage_name", "opportunity_type").agg(
        F.count(F.lit(1)).alias("deals"),
        F.avg(days).alias("avg_days_to_close"),
        F.median(days).alias("median_days_to_close"),
        F.avg("push_count").alias("avg_push_count"),
        F.try_divide(F.lit(100.0) * count_where(F.col("push_count") > 0), known).alias("pushed_pct"),
    )


def rep_quota_attainment(quotas: DataFrame, deals: DataFrame, crm_users: DataFrame) -> DataFrame:
    """Both sides are summed per rep and quarter before they meet, so a rep with very
    many deals is one row in the join."""
    period = ["owner_id", "fiscal_year", "fiscal_quarter"]
    targets = (live(quotas, "is_deleted").where(F.col("owner_id").isNotNull())
               .groupBy(*period).agg(F.sum("quota_amount").cast("decimal(38,2)").alias("quota_amount")))
    won = (deals.where(F.col("is_won") & F.col("owner_id").isNotNull())
           .groupBy(*period).agg(F.count(F.lit(1)).alias("won_deals"), F.sum("amount").cast("decimal(38,2)").alias("won_bookings")))
    users = crm_users.select("sf_user_id", F.col("full_name").alias("sales_rep_name"))
    both = targets.join(won, period, "full").join(users, F.col("owner_id") == F.col("sf_user_id"), "left")
    bookings = F.coalesce("won_bookings", F.lit(0).cast("decimal(38,2)"))
    return both.select(
        F.col("owner_id").alias("sales_rep_id"), "sales_rep_name", "fiscal_year", "fiscal_quarter", "quota_amount",
        F.coalesce("won_deals", F.lit(0)).cast("bigint").alias("won_deals"),
        bookings.alias("won_bookings"),
        N.ratio(bookings, "quota_amount", 2, factor=100).alias("attainment_pct"),
    )


def project_budget_burn(workspaces: DataFrame, time_totals: DataFrame, stories: DataFrame) -> DataFrame:
    hours = time_totals.select(F.col("workspace_id").alias("_t_ws"), F.col("total_hours").alias("_hours"))
    tasks = stories.select(F.col("workspace_id").alias("_s_ws"), "total_estimated_hours", "story_completion_pct",
                           "total_stories", "completed_stories")
    joined = (workspaces.join(hours, F.col("workspace_id") == F.col("_t_ws"), "left")
              .join(tasks, F.col("workspace_id") == F.col("_s_ws"), "left"))
    total_hours = F.coalesce("_hours", F.lit(0).cast("decimal(38,2)"))
    used = N.ratio(F.coalesce("budget_used_dollars", F.lit(0)), "budget_dollars", 2, factor=100)
    return joined.select(
        "workspace_id", "project_name", "project_status", "budget_dollars", "budget_used_dollars",
        used.alias("budget_used_pct"),
        total_hours.alias("total_hours"),
        "total_estimated_hours",
        N.ratio(total_hours, "total_estimated_hours", 2, factor=100).alias("hours_used_pct"),
        F.coalesce("total_stories", F.lit(0)).cast("bigint").alias("total_stories"),
        F.coalesce("completed_stories", F.lit(0)).cast("bigint").alias("completed_stories"),
        "story_completion_pct",
        F.coalesce(used > F.col("story_completion_pct"), F.lit(False)).alias("burns_too_fast"),
    )
