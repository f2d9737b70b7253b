"""Rollups: child rows summarised to their parent's grain.

Every rollup is a hash aggregation with a map-side partial step, so a hot key
(the internal workspace with a tenth of all time, the large customer, the
top products) is pre-aggregated on each executor before the shuffle and never
lands in one task as raw rows. Picking "the first row" of a group (primary
line, project lead) uses ``min_by`` over a total order instead of a window,
so it also aggregates partially instead of sorting a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeloop.functions import numeric as N
from closeloop.functions.numeric import count_where, rounded


# ---------------------------------------------------------------------------
# Deal lines
# ---------------------------------------------------------------------------

def deal_line_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per deal with every line measure the marts use.

    A line's weight k is the number of live lines of the same deal with the
    same (non-NULL) product, or 1 without a product: sums and means count each
    line k times. Rather than joining lines to their own ranking (k^2 rows per
    repeated product), lines are first aggregated per (deal, product), where k
    is simply the group's row count, and the per-group partial sums are then
    weighted by k. The primary line is the one with the highest total price,
    a NULL price ranking first, ties to the smaller line id.
    """
    tp = F.col("total_price")
    # Total order for "first line": NULL price first, then highest price,
    # then smallest line id. min_by over it picks the primary line.
    line_rank = F.struct(
        tp.isNotNull().alias("has_price"),
        F.coalesce(-tp, F.lit(0)).alias("neg_price"),
        F.col("line_item_id").alias("line_id"),
    )
    per_product = (
        lines.groupBy("opportunity_id", "product_id")
        .agg(
            # Line ids are unique and never NULL in the source table, so the
            # group's row count is also its count of distinct line ids.
            F.count(F.lit(1)).alias("n"),
            F.sum(tp).alias("s_tp"),
            F.sum("quantity").alias("s_q"),
            F.sum("unit_price").alias("s_up"),
            F.count("unit_price").alias("c_up"),
            F.sum("discount_percent").alias("s_disc"),
            F.count("discount_percent").alias("c_disc"),
            F.max(tp).alias("max_tp"),
            F.min(tp).alias("min_tp"),
            F.min(line_rank).alias("rank"),
        )
        .withColumns({
            "w": F.when(F.col("product_id").isNull(), F.lit(1)).otherwise(F.col("n")),
            # The first line's price is read back from its rank.
            "first_tp": F.when(F.col("rank")["has_price"], -F.col("rank")["neg_price"]),
        })
    )
    prod = products.select(
        F.col("product_id").alias("_pid"), "product_name", "product_family"
    )
    enriched = per_product.join(prod, per_product["product_id"] == prod["_pid"], "left")
    w = F.col("w")
    primary = F.min_by(
        F.struct(
            F.col("product_id").alias("id"),
            F.col("product_name").alias("name"),
            F.col("product_family").alias("family"),
            F.col("first_tp").alias("value"),
        ),
        F.col("rank"),
    )
    families = F.collect_set("product_family")
    agg = enriched.groupBy("opportunity_id").agg(
        F.sum("n").alias("line_item_count"),
        F.count("product_id").alias("unique_products"),
        F.size(families).cast("bigint").alias("unique_product_families"),
        F.sum(w * F.col("s_tp")).alias("_w_tp"),
        F.sum(w * F.col("s_q")).alias("_w_q"),
        F.sum(w * F.col("s_up")).alias("_w_up"),
        F.sum(w * F.col("c_up")).alias("_wc_up"),
        F.sum(w * F.col("s_disc")).alias("_w_disc"),
        F.sum(w * F.col("c_disc")).alias("_wc_disc"),
        F.max("max_tp").alias("_max_tp"),
        F.min("min_tp").alias("_min_tp"),
        primary.alias("_primary"),
        F.array_join(F.array_sort(families), ", ").alias("all_product_families"),
    )
    p = F.col("_primary")
    has_primary = p["id"].isNotNull()
    return agg.select(
        "opportunity_id",
        "line_item_count",
        "unique_products",
        "unique_product_families",
        rounded("_w_tp", 2).alias("total_line_item_value"),
        rounded("_w_q", 2).alias("total_quantity"),
        N.ratio("_w_up", "_wc_up", 2).alias("avg_unit_price"),
        N.ratio("_w_disc", "_wc_disc", 2).alias("avg_discount_pct"),
        rounded("_max_tp", 2).alias("largest_line_item_value"),
        rounded("_min_tp", 2).alias("smallest_line_item_value"),
        "all_product_families",
        F.when(has_primary, p["id"]).alias("primary_product_id"),
        F.when(has_primary, p["name"]).alias("primary_product_name"),
        F.when(has_primary, p["family"]).alias("primary_product_family"),
        F.when(has_primary, p["value"]).cast("decimal(18,2)").alias("primary_product_value"),
        F.when(has_primary, N.ratio(p["value"], F.col("_w_tp"), 2, factor=100)).alias(
            "primary_product_value_pct"
        ),
    )


LINE_TOTAL_COLUMNS = [
    "opportunity_id", "line_item_count", "unique_products", "unique_product_families",
    "total_line_item_value", "total_quantity", "avg_unit_price", "avg_discount_pct",
    "largest_line_item_value", "smallest_line_item_value", "all_product_families",
]
PRIMARY_PRODUCT_COLUMNS = [
    "opportunity_id", "primary_product_id", "primary_product_name",
    "primary_product_family", "primary_product_value", "primary_product_value_pct",
]


def line_item_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    return deal_line_rollup(lines, products).select(*LINE_TOTAL_COLUMNS)


def primary_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    return deal_line_rollup(lines, products).select(*PRIMARY_PRODUCT_COLUMNS)


# ---------------------------------------------------------------------------
# Workspace time
# ---------------------------------------------------------------------------

TIME_TOTAL_COLUMNS = [
    "workspace_id", "total_time_entries", "unique_contributors", "days_worked",
    "total_hours", "billable_hours", "non_billable_hours", "total_revenue", "total_cost",
    "gross_margin", "avg_bill_rate", "avg_cost_rate", "billability_pct",
    "first_time_entry_date", "last_time_entry_date", "span_days",
]


def _lead_aggregates() -> list[F.Column]:
    """Aggregates over per-(workspace, user) rows with ``_user_hours``: the
    user with most hours (ties to the smaller id), and whether any entry had
    no user (which makes the lead unknown)."""
    order = F.struct((-F.col("_user_hours")).alias("neg_hours"), F.col("user_id"))
    return [
        F.max(F.col("user_id").isNull()).alias("_has_null_user"),
        F.min_by(F.struct("user_id", "_user_hours"), order).alias("_lead"),
    ]


def _lead_columns() -> list[F.Column]:
    known = F.col("_has_null_user") == F.lit(False)
    return [
        F.when(known, F.col("_lead")["user_id"]).alias("lead_user_id"),
        F.when(known, F.col("_lead")["_user_hours"]).cast("decimal(38,6)").alias("top_contributor_hours"),
    ]


def workspace_time_rollup(entries: DataFrame, distinct_counts: bool = True) -> DataFrame:
    """Per workspace: counts, hours, money, per-entry rate means and dates,
    plus the project lead (``lead_user_id``, ``top_contributor_hours``).

    Every live row counts (a row delivered twice counts twice in sums); the
    entry count is of distinct ids. The lead is the user with the most summed
    hours, ties to the smaller id; any entry without a user makes the lead
    unknown (NULL).

    Without ``distinct_counts`` the number of entries and of days worked is left
    out, and the entries are read once. With it there are two reads, both aggregated map-side before any
    shuffle, so even the hottest workspace is pre-reduced in every task:

    - integer sums per (workspace, user), which then fold per workspace into
      the totals, the number of distinct users and the lead, all at once;
    - distinct entry ids and days per workspace, over those narrow columns
      only, which Catalyst expands and shuffles by (workspace, value).

    Both come out hash-partitioned by workspace, so joining them adds no
    shuffle. (Source rows always carry a workspace id.)
    """
    billable = F.col("is_billable")
    m, fix = F.col("minutes"), F.col("hour_fix")
    rate, cost_rate = F.col("rate_cents"), F.col("cost_rate_cents")

    def where(cond, x):
        return F.when(cond, x).otherwise(F.lit(0))

    distinct = entries.groupBy("workspace_id").agg(
        F.count_distinct("time_entry_id").alias("total_time_entries"),
        F.count_distinct("date_performed").alias("days_worked"),
    )
    # Integer sums only; exact hours and dollars are formed once per group.
    int_sums = ["_m", "_f", "_bm", "_bf", "_nbm", "_nbf", "_mr", "_fr", "_mc", "_fc",
                "_s_rate", "_c_rate", "_s_cost_rate", "_c_cost_rate"]
    per_user = entries.groupBy(F.col("workspace_id").alias("_ws"), "user_id").agg(
        F.sum(m).alias("_m"), F.sum(fix).alias("_f"),
        F.sum(where(billable, m)).alias("_bm"), F.sum(where(billable, fix)).alias("_bf"),
        F.sum(where(~billable, m)).alias("_nbm"), F.sum(where(~billable, fix)).alias("_nbf"),
        F.sum(m * rate).alias("_mr"), F.sum(fix * rate).alias("_fr"),
        F.sum(m * cost_rate).alias("_mc"), F.sum(fix * cost_rate).alias("_fc"),
        F.sum(F.when(billable, rate)).alias("_s_rate"),
        F.count(F.when(billable, rate)).alias("_c_rate"),
        F.sum(cost_rate).alias("_s_cost_rate"),
        F.count(cost_rate).alias("_c_cost_rate"),
        F.min("date_performed").alias("first_time_entry_date"),
        F.max("date_performed").alias("last_time_entry_date"),
    ).withColumn("_user_hours", N.hours_from_minute_sums("_m", "_f"))
    per_ws = per_user.groupBy("_ws").agg(
        *[F.sum(c).alias(c) for c in int_sums],
        F.count("user_id").alias("unique_contributors"),
        F.min("first_time_entry_date").alias("first_time_entry_date"),
        F.max("last_time_entry_date").alias("last_time_entry_date"),
        *_lead_aggregates(),
    ).select(
        "_ws", "unique_contributors", "_s_rate", "_c_rate", "_s_cost_rate", "_c_cost_rate",
        "first_time_entry_date", "last_time_entry_date", "_has_null_user", "_lead",
        N.hours_from_minute_sums("_m", "_f").alias("_h"),
        N.hours_from_minute_sums("_bm", "_bf").alias("_bh"),
        N.hours_from_minute_sums("_nbm", "_nbf").alias("_nbh"),
        N.dollars_from_minute_cent_sums("_mr", "_fr").alias("_rev"),
        N.dollars_from_minute_cent_sums("_mc", "_fc").alias("_cost"),
    )
    counts = ["total_time_entries", "days_worked"] if distinct_counts else []
    agg = distinct.join(per_ws, distinct["workspace_id"] == per_ws["_ws"], "inner") if distinct_counts else per_ws
    return agg.select(
        F.col("_ws").alias("workspace_id"),
        *counts,
        "unique_contributors",
        rounded("_h", 2).alias("total_hours"),
        rounded("_bh", 2).alias("billable_hours"),
        rounded("_nbh", 2).alias("non_billable_hours"),
        rounded("_rev", 2).alias("total_revenue"),
        rounded("_cost", 2).alias("total_cost"),
        rounded(F.col("_rev") - F.col("_cost"), 2).alias("gross_margin"),
        # Rates are summed in cents: mean dollars = cents / (100 * count).
        N.ratio("_s_rate", F.col("_c_rate") * F.lit(100), 2).alias("avg_bill_rate"),
        N.ratio("_s_cost_rate", F.col("_c_cost_rate") * F.lit(100), 2).alias("avg_cost_rate"),
        N.ratio("_bh", "_h", 2, factor=100).alias("billability_pct"),
        "first_time_entry_date",
        "last_time_entry_date",
        (F.datediff("last_time_entry_date", "first_time_entry_date") + F.lit(1)).alias("span_days"),
        *_lead_columns(),
    )


def workspace_time_totals(entries: DataFrame) -> DataFrame:
    return workspace_time_rollup(entries).select(*TIME_TOTAL_COLUMNS)


def with_lead_names(time_rollup: DataFrame, psa_users: DataFrame) -> DataFrame:
    """Time rollup rows with the lead's name and title (PSA users by id)."""
    users = psa_users.select(
        F.col("ml_user_id").alias("_uid"),
        F.col("full_name").alias("top_contributor_name"),
        F.col("job_title").alias("top_contributor_title"),
    )
    out = time_rollup.join(users, time_rollup["lead_user_id"] == users["_uid"], "left")
    return out.drop("_uid")


def workspace_top_contributor(entries: DataFrame, psa_users: DataFrame) -> DataFrame:
    """Per workspace: the project lead's name, title and summed hours (one
    read of the entries: only the per-user half of the time rollup)."""
    per_user = entries.groupBy("workspace_id", "user_id").agg(
        F.sum("minutes").alias("_m"), F.sum("hour_fix").alias("_f"),
    ).withColumn("_user_hours", N.hours_from_minute_sums("_m", "_f"))
    lead = per_user.groupBy("workspace_id").agg(*_lead_aggregates()).select("workspace_id", *_lead_columns())
    return with_lead_names(lead, psa_users).select(
        "workspace_id", "top_contributor_name", "top_contributor_title", "top_contributor_hours",
    )


def story_summary(stories: DataFrame) -> DataFrame:
    state = F.col("story_state")
    completed = count_where(state == "completed")
    agg = stories.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("total_stories"),
        completed.alias("completed_stories"),
        count_where(state == "in progress").alias("in_progress_stories"),
        count_where(state == "not started").alias("not_started_stories"),
        F.sum("time_estimate_hours").alias("_est"),
        F.sum("logged_billable_hours").alias("_lb"),
        F.sum("logged_nonbillable_hours").alias("_lnb"),
        F.sum("budget_estimate_dollars").alias("_budget"),
        F.size(F.collect_set("story_type")).cast("bigint").alias("unique_story_types"),
        F.min("start_date").alias("earliest_story_start"),
        F.max("due_date").alias("latest_story_due"),
    )
    return agg.select(
        "workspace_id",
        "total_stories",
        "completed_stories",
        "in_progress_stories",
        "not_started_stories",
        N.ratio("completed_stories", "total_stories", 2, factor=100).alias("story_completion_pct"),
        rounded("_est", 2).alias("total_estimated_hours"),
        rounded("_lb", 2).alias("total_logged_billable_hours"),
        rounded("_lnb", 2).alias("total_logged_nonbillable_hours"),
        rounded("_budget", 2).alias("total_budget_estimate"),
        "unique_story_types",
        "earliest_story_start",
        "latest_story_due",
    )


# ---------------------------------------------------------------------------
# Account, product and user statistics
# ---------------------------------------------------------------------------

def account_deal_stats(deals: DataFrame) -> DataFrame:
    won = F.col("is_won")
    closed = F.col("is_closed")
    amount = F.col("amount")
    agg = deals.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("total_opportunities"),
        count_where(won).alias("won_opportunities"),
        count_where(closed & ~won).alias("lost_opportunities"),
        count_where(~closed).alias("open_opportunities"),
        count_where(closed).alias("_closed"),
        F.sum(F.when(won, amount).otherwise(F.lit(0))).alias("total_won_revenue"),
        F.sum(F.when(~closed, amount).otherwise(F.lit(0))).alias("open_pipeline_value"),
        F.sum(F.when(won, amount)).alias("_won_sum"),
        F.count(F.when(won, amount)).alias("_won_n"),
    )
    return agg.select(
        "account_id",
        "total_opportunities",
        "won_opportunities",
        "lost_opportunities",
        "open_opportunities",
        F.col("total_won_revenue").cast("decimal(38,2)"),
        F.col("open_pipeline_value").cast("decimal(38,2)"),
        F.try_divide(F.col("_won_sum").cast("double"), F.col("_won_n")).alias("avg_won_deal_size"),
        N.ratio("won_opportunities", "_closed", 2, factor=100).alias("win_rate_pct"),
    )


def product_sales_stats(lines: DataFrame) -> DataFrame:
    agg = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("times_sold"),
        F.count_distinct("opportunity_id").alias("unique_opportunities"),
        F.sum("total_price").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("quantity").cast("decimal(38,2)").alias("total_quantity_sold"),
        F.sum("unit_price").alias("_s_up"),
        F.count("unit_price").alias("_c_up"),
    )
    return agg.select(
        "product_id", "times_sold", "unique_opportunities", "total_revenue",
        "total_quantity_sold",
        F.try_divide(F.col("_s_up").cast("double"), F.col("_c_up")).alias("avg_selling_price"),
    )


def user_utilization(entries: DataFrame) -> DataFrame:
    billable = F.col("is_billable")
    m, fix = F.col("minutes"), F.col("hour_fix")
    agg = entries.groupBy("user_id").agg(
        F.sum(m).alias("_m"), F.sum(fix).alias("_f"),
        F.sum(F.when(billable, m).otherwise(F.lit(0))).alias("_bm"),
        F.sum(F.when(billable, fix).otherwise(F.lit(0))).alias("_bf"),
        F.count_distinct("workspace_id").alias("active_projects"),
    ).select(
        "user_id", "active_projects",
        N.hours_from_minute_sums("_m", "_f").alias("total_hours"),
        N.hours_from_minute_sums("_bm", "_bf").alias("billable_hours"),
    )
    return agg.select(
        "user_id", "total_hours", "billable_hours", "active_projects",
        N.ratio("billable_hours", "total_hours", 2, factor=100).alias("utilization_pct"),
    )
