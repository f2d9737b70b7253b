"""Reports on how long things last: deals until they close, and projects of one lead
that run at the same time.

Both first add up all rows of a group that share a day. What remains per group is at
most one row per day of the calendar, so running sums stay small for any group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closeloop.functions.numeric import count_where

CLOSED_UNTIL = dt.date(2026, 6, 30)


def time_to_close_curve(deals: DataFrame, as_of: dt.date = CLOSED_UNTIL) -> DataFrame:
    """Kaplan-Meier estimate per deal type: the share of deals still open, and the share
    won, after each number of days on which a deal closed. Deals that are still open on
    ``as_of`` count as long as they have been watched."""
    until = F.lit(as_of)
    created = F.to_date("created_date")
    closed = F.coalesce(F.col("is_closed") & (F.col("close_date") <= until), F.lit(False))
    seen = deals.where(created <= until).select(
        "opportunity_type", closed.alias("ended"), (closed & F.coalesce("is_won", F.lit(False))).alias("ended_won"),
        F.greatest(F.datediff(F.when(closed, F.col("close_date")).otherwise(until), created), F.lit(0)).alias("days"))
    by_day = seen.groupBy("opportunity_type", "days").agg(F.count("*").alias("deals"), count_where(F.col("ended")).alias("closed"), count_where(F.col("ended_won")).alias("won"))
    own = Window.partitionBy("opportunity_type")
    longer = own.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = own.orderBy("days")
    at_risk = by_day.withColumn("at_risk", F.sum("deals").over(longer)).where("closed > 0")
    still_open = at_risk.withColumn("open_share", F.product(1 - F.col("closed") / F.col("at_risk")).over(shorter.rowsBetween(Window.unboundedPreceding, 0)))
    step = still_open.withColumn("_won", F.col("won") / F.col("at_risk") * F.lag("open_share", 1, 1.0).over(shorter))
    return step.select("opportunity_type", "days", "at_risk", F.col("closed").cast("bigint"), F.col("won").cast("bigint"), "open_share",
                       F.sum("_won").over(shorter.rowsBetween(Window.unboundedPreceding, 0)).alias("won_share"))


def lead_peak_projects(projects: DataFrame) -> DataFrame:
    """Per project lead, the most projects that run on one day and when that is. A project
    runs from its first to its last time entry, both days included."""
    starts = F.struct(F.col("first_time_entry_date").alias("day"), F.lit(1).alias("change"), F.lit(1).alias("led"))
    ends = F.struct(F.date_add("last_time_entry_date", 1).alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("led"))
    changes = (projects.where("top_contributor_name IS NOT NULL").select(F.col("top_contributor_name").alias("project_lead"), F.explode(F.array(starts, ends)).alias("e"))
               .groupBy("project_lead", "e.day").agg(F.sum("e.change").alias("change"), F.sum("e.led").alias("led")))
    own = Window.partitionBy("project_lead").orderBy("day")
    running = changes.select("project_lead", "day", "led", F.sum("change").over(own).alias("running"), F.lead("day").over(own).alias("next"))
    days = running.groupBy("project_lead", "running").agg(F.sum("led").alias("led"), F.min("day").alias("first"), F.max(F.date_sub("next", 1)).alias("last"),
                                                          F.sum(F.datediff("next", "day")).alias("days"))
    top = F.max_by(F.struct("first", "last", "days"), "running")
    return (days.groupBy("project_lead").agg(F.sum("led").alias("projects_led"), F.max("running").alias("peak_projects"), top.alias("top"))
            .select("project_lead", "projects_led", "peak_projects", F.col("top.first").alias("first_peak_date"), F.col("top.last").alias("last_peak_date"),
                    F.col("top.days").alias("days_at_peak")))
