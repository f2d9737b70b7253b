"""Reports for finance: the backlog of sold work and time not yet invoiced."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeloop.functions import numeric as N
from closeloop.functions.numeric import rounded
from closeloop.sources.raw import LANDED_AT


def monthly_delivery_backlog(deals: DataFrame, workspaces: DataFrame, entries: DataFrame) -> DataFrame:
    """``entries`` are :func:`closeloop.plans.staging.time_entry_measures` rows.

    Time is summed per workspace and month before it meets the won deals, so the
    busiest workspace is a few rows in the join. The running sum has one row per
    calendar month, whatever the size of the tables.
    """
    won = deals.where("is_won")
    booked = won.groupBy(F.trunc("close_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("won_deals"), F.sum("amount").alias("_booked"))
    m, fix, rate = F.col("minutes"), F.col("hour_fix"), F.col("rate_cents")
    sums = ["_m", "_f", "_mr", "_fr"]
    per_workspace = entries.groupBy("workspace_id", F.trunc("date_performed", "month").alias("month")).agg(
        F.sum(m).alias("_m"), F.sum(fix).alias("_f"), F.sum(m * rate).alias("_mr"), F.sum(fix * rate).alias("_fr"))
    sold = workspaces.join(won, F.col("linked_opportunity_id") == F.col("opportunity_id"), "left_semi").select("workspace_id")
    delivered = (per_workspace.join(sold, "workspace_id", "left_semi")
                 .groupBy("month").agg(*[F.sum(c).alias(c) for c in sums])
                 .select("month", N.hours_from_minute_sums("_m", "_f").alias("_hours"),
                         N.dollars_from_minute_cent_sums("_mr", "_fr").alias("_revenue")))
    found = booked.join(delivered, "month", "full")
    months = found.agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low IS NOT NULL").select(
        F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    exact = "decimal(28,8)"  # keeps all decimals of a difference
    zero = F.lit(0).cast(exact)
    amount, revenue = (F.coalesce(F.col(c).cast(exact), zero) for c in ("_booked", "_revenue"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.join(found, "month", "left").select(
        "month",
        F.coalesce("won_deals", F.lit(0)).cast("bigint").alias("won_deals"),
        amount.cast("decimal(38,2)").alias("booked_amount"),
        rounded(F.coalesce("_hours", F.lit(0).cast("decimal(38,6)")), 2).alias("delivered_hours"),
        rounded(revenue, 2).alias("delivered_revenue"),
        rounded(F.sum(amount - revenue).over(so_far), 2).alias("backlog"),
    )


def unbilled_time_aging(time_entry: DataFrame, workspaces: DataFrame, deals: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """``time_entry`` is the raw table: an entry that was changed later counts by its
    latest landing, so a correction can also take it off the list."""
    open_entry = (~F.col("_fivetran_deleted") & F.col("billable") & F.col("approved") & ~F.col("is_invoiced")).alias("open_entry")
    columns = ["workspace_id", "date_performed", "time_in_minutes", "rate_in_cents", "open_entry"]
    latest = (time_entry.select("id", LANDED_AT, *columns[:-1], open_entry)
              .groupBy("id").agg(*[F.max_by(c, LANDED_AT).alias(c) for c in columns])
              .where(F.col("open_entry") & (F.col("date_performed") <= F.lit(as_of))))
    age = F.datediff(F.lit(as_of), "date_performed")
    worth = F.coalesce(F.col("time_in_minutes") * F.col("rate_in_cents"), F.lit(0))  # in cents, times 60
    buckets = {"revenue_0_30": age <= 30, "revenue_31_60": age.between(31, 60), "revenue_61_90": age.between(61, 90), "revenue_over_90": age > 90}
    totals = latest.groupBy("workspace_id").agg(
        F.sum("time_in_minutes").alias("_minutes"), F.sum(worth).alias("unbilled_revenue"),
        *[F.sum(F.when(within, worth).otherwise(0)).alias(name) for name, within in buckets.items()],
        F.min("date_performed").alias("oldest_entry_date"))
    customers = deals.select("opportunity_id", "account_id").join(accounts.select("account_id", "account_name"), "account_id")
    projects = workspaces.select("workspace_id", "project_name", "linked_opportunity_id").join(
        customers, F.col("linked_opportunity_id") == F.col("opportunity_id"), "left")
    return totals.join(projects, "workspace_id", "left").select(
        "workspace_id", "project_name", "account_name",
        N.ratio("_minutes", F.lit(60), 2).alias("unbilled_hours"),
        *[N.ratio(c, F.lit(6000), 2).alias(c) for c in ("unbilled_revenue", *buckets)],
        "oldest_entry_date",
    )
