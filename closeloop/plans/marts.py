"""The five marts: four dimensions and the deal-delivery fact.

No mart reads another mart; each is composed from staging views and rollups,
so each is one Catalyst plan. Joins that share a key are kept adjacent, so
Spark reuses one hash partitioning for them (the workspace rollups are joined
to workspaces before the workspaces meet the deals).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeloop.functions import numeric as N
from closeloop.functions import rules as R

def _zero_money() -> F.Column:
    return F.lit(0).cast("decimal(38,2)")


def _zero_count() -> F.Column:
    return F.lit(0).cast("bigint")


def _z(col: str, count: bool = False) -> F.Column:
    """The column, or zero when the rollup had no row."""
    return F.coalesce(F.col(col), _zero_count() if count else _zero_money())


def dim_customer(accounts: DataFrame, stats: DataFrame) -> DataFrame:
    s = stats.withColumnRenamed("account_id", "_aid")
    out = accounts.join(s, accounts["account_id"] == s["_aid"], "left")
    return out.select(
        "account_id", "account_name", "industry", "annual_revenue", "number_of_employees",
        "billing_city", "billing_state", "billing_country", "billing_postal_code", "phone",
        "website", "owner_id", "last_activity_date", "created_date",
        _z("total_opportunities", True).alias("total_opportunities"),
        _z("won_opportunities", True).alias("won_opportunities"),
        _z("lost_opportunities", True).alias("lost_opportunities"),
        _z("open_opportunities", True).alias("open_opportunities"),
        _z("total_won_revenue").alias("total_won_revenue"),
        _z("open_pipeline_value").alias("open_pipeline_value"),
        "avg_won_deal_size",
        "win_rate_pct",
    )


def dim_product(products: DataFrame, stats: DataFrame) -> DataFrame:
    s = stats.withColumnRenamed("product_id", "_pid")
    out = products.join(s, products["product_id"] == s["_pid"], "left")
    return out.select(
        "product_id", "product_name", "product_code", "product_description",
        "product_family", "is_active", "currency_iso_code", "created_date",
        _z("times_sold", True).alias("times_sold"),
        _z("unique_opportunities", True).alias("unique_opportunities"),
        _z("total_revenue").alias("total_revenue"),
        _z("total_quantity_sold").alias("total_quantity_sold"),
        "avg_selling_price",
    )


def workspace_rollups(workspaces: DataFrame, time_with_lead: DataFrame, stories: DataFrame) -> DataFrame:
    """Live workspaces with their time totals, lead and task rollups (both
    keyed by workspace_id, so the two joins share one partitioning)."""
    t = time_with_lead.drop("lead_user_id").withColumnRenamed("workspace_id", "_t_ws")
    s = stories.withColumnRenamed("workspace_id", "_s_ws")
    out = workspaces.join(t, workspaces["workspace_id"] == t["_t_ws"], "left")
    out = out.join(s, out["workspace_id"] == s["_s_ws"], "left")
    return out.drop("_t_ws", "_s_ws")


# Columns of the fact that come from the time and task measures of workspaces.
MEASURE_COLUMNS = {
    "project_total_hours", "project_billable_hours", "project_non_billable_hours", "project_revenue",
    "project_cost", "project_gross_margin", "project_billability_pct", "project_avg_bill_rate",
    "project_avg_cost_rate", "project_team_size", "project_first_time_entry", "project_last_time_entry",
    "project_active_span_days", "project_lead_name", "project_lead_title", "project_lead_hours",
    "project_total_tasks", "project_completed_tasks", "project_in_progress_tasks",
    "project_task_completion_pct", "project_estimated_hours", "revenue_realization_pct", "margin_pct",
    "project_health_status",
}


def project_health(workspaces_with_time: DataFrame, as_of: dt.date) -> DataFrame:
    """Per live workspace: overdue flag and the project dimension's health."""
    w = workspaces_with_time
    return w.select(
        "workspace_id",
        "project_status",
        R.project_overdue(F.col("due_date"), F.col("project_status"), as_of).alias("is_overdue"),
        R.project_health(
            F.col("project_status"), F.col("budget_used_dollars"), F.col("budget_dollars"),
            F.col("due_date"), F.col("billability_pct"), F.col("total_hours"),
            F.col("percentage_complete"), as_of,
        ).alias("health_status"),
    )


DIM_PROJECT_COLUMNS = [
    "workspace_id", "project_name", "project_description", "project_status", "status_message",
    "start_date", "due_date", "effective_due_date", "percentage_complete", "is_budgeted",
    "budget_dollars", "budget_used_dollars", "budget_remaining_dollars", "is_over_budget",
    "is_archived", "currency", "linked_opportunity_id", "intacct_customer_id", "sales_rep_name",
    "mrr_amount", "ps_amount", "deal_close_date", "created_date", "is_overdue", "health_status",
    "total_hours", "billable_hours", "non_billable_hours", "total_billable_revenue", "total_cost",
    "gross_margin", "avg_bill_rate", "avg_cost_rate", "billability_pct", "unique_contributors",
    "first_time_entry_date", "last_time_entry_date", "top_contributor_name",
    "top_contributor_title", "top_contributor_hours", "total_stories", "completed_stories",
    "in_progress_stories", "story_completion_pct", "total_estimated_hours",
]


def dim_project(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """``enriched`` is :func:`workspace_rollups` output."""
    return enriched.select(
        "workspace_id", "project_name", "project_description", "project_status", "status_message",
        "start_date", "due_date", "effective_due_date", "percentage_complete", "is_budgeted",
        "budget_dollars", "budget_used_dollars",
        (F.col("budget_dollars") - F.coalesce("budget_used_dollars", F.lit(0).cast("decimal(20,2)")))
        .cast("decimal(21,2)").alias("budget_remaining_dollars"),
        "is_over_budget", "is_archived", "currency", "linked_opportunity_id",
        "intacct_customer_id", "sales_rep_name", "mrr_amount", "ps_amount", "deal_close_date",
        "created_date",
        R.project_overdue(F.col("due_date"), F.col("project_status"), as_of).alias("is_overdue"),
        R.project_health(
            F.col("project_status"), F.col("budget_used_dollars"), F.col("budget_dollars"),
            F.col("due_date"), F.col("billability_pct"), F.col("total_hours"),
            F.col("percentage_complete"), as_of,
        ).alias("health_status"),
        _z("total_hours").alias("total_hours"),
        _z("billable_hours").alias("billable_hours"),
        _z("non_billable_hours").alias("non_billable_hours"),
        _z("total_revenue").alias("total_billable_revenue"),
        _z("total_cost").alias("total_cost"),
        _z("gross_margin").alias("gross_margin"),
        "avg_bill_rate", "avg_cost_rate", "billability_pct",
        _z("unique_contributors", True).alias("unique_contributors"),
        "first_time_entry_date", "last_time_entry_date", "top_contributor_name",
        "top_contributor_title", "top_contributor_hours",
        _z("total_stories", True).alias("total_stories"),
        _z("completed_stories", True).alias("completed_stories"),
        _z("in_progress_stories", True).alias("in_progress_stories"),
        "story_completion_pct", "total_estimated_hours",
    )


FACT_COLUMNS = [
    "opportunity_id", "workspace_id", "account_id", "sales_rep_id", "primary_product_id",
    "opportunity_name", "stage_name", "opportunity_type", "lead_source", "forecast_category",
    "is_closed", "is_won", "currency_iso_code", "fiscal_quarter", "fiscal_year",
    "record_type_name", "record_type_object", "linked_booking_opportunity_id",
    "account_name", "industry", "sales_rep_name",
    "deal_amount", "probability", "push_count", "deal_close_date", "deal_created_date",
    "deal_last_activity_date",
    "line_item_count", "unique_products", "unique_product_families", "total_line_item_value",
    "avg_unit_price", "avg_discount_pct", "primary_product_name", "primary_product_family",
    "primary_product_value", "all_product_families",
    "project_name", "project_status", "project_start_date", "project_due_date",
    "project_pct_complete", "project_budget", "project_spend", "project_is_over_budget",
    "has_linked_project",
    "project_total_hours", "project_billable_hours", "project_non_billable_hours",
    "project_revenue", "project_cost", "project_gross_margin", "project_billability_pct",
    "project_avg_bill_rate", "project_avg_cost_rate", "project_team_size",
    "project_first_time_entry", "project_last_time_entry", "project_active_span_days",
    "project_lead_name", "project_lead_title", "project_lead_hours",
    "project_total_tasks", "project_completed_tasks", "project_in_progress_tasks",
    "project_task_completion_pct", "project_estimated_hours",
    "revenue_realization_pct", "margin_pct", "days_close_to_kickoff",
    "planned_project_duration_days", "deal_delivery_status", "project_health_status",
]


def deals_with_workspaces(deals: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Each deal once per live workspace typed with exactly its id, or once
    with no workspace. ``workspaces`` may carry extra (rollup) columns."""
    ws = workspaces.withColumnRenamed("workspace_id", "ws_id")
    return deals.join(ws, deals["opportunity_id"] == ws["linked_opportunity_id"], "left")


def margin_pct(total_revenue: F.Column, gross_margin: F.Column) -> F.Column:
    return N.ratio(F.coalesce(gross_margin, F.lit(0)), total_revenue, 2, factor=100)


def fact_deal_delivery(
    deals: DataFrame,
    enriched_workspaces: DataFrame,
    accounts: DataFrame,
    crm_users: DataFrame,
    line_rollup: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """One row per deal and linked live workspace (or one unlinked row).

    ``enriched_workspaces`` is :func:`workspace_rollups` output and
    ``line_rollup`` is the per-deal line rollup. Deal amounts repeat when two
    workspaces carry the same deal id; that is the declared grain.
    """
    w = enriched_workspaces.select(
        F.col("workspace_id").alias("ws_id"),
        "linked_opportunity_id",
        F.col("project_name"),
        F.col("project_status"),
        F.col("start_date").alias("project_start_date"),
        F.col("due_date").alias("project_due_date"),
        F.col("percentage_complete").alias("project_pct_complete"),
        F.col("budget_dollars").alias("project_budget"),
        F.col("budget_used_dollars").alias("project_spend"),
        F.col("is_over_budget").alias("project_is_over_budget"),
        F.col("total_hours").alias("_t_hours"),
        F.col("billable_hours").alias("_t_bhours"),
        F.col("non_billable_hours").alias("_t_nbhours"),
        F.col("total_revenue").alias("_t_rev"),
        F.col("total_cost").alias("_t_cost"),
        F.col("gross_margin").alias("_t_margin"),
        F.col("billability_pct").alias("project_billability_pct"),
        F.col("avg_bill_rate").alias("project_avg_bill_rate"),
        F.col("avg_cost_rate").alias("project_avg_cost_rate"),
        F.col("unique_contributors").alias("_t_team"),
        F.col("first_time_entry_date").alias("project_first_time_entry"),
        F.col("last_time_entry_date").alias("project_last_time_entry"),
        F.col("span_days").alias("project_active_span_days"),
        F.col("top_contributor_name").alias("project_lead_name"),
        F.col("top_contributor_title").alias("project_lead_title"),
        F.col("top_contributor_hours").alias("project_lead_hours"),
        F.col("total_stories").alias("_s_total"),
        F.col("completed_stories").alias("_s_done"),
        F.col("in_progress_stories").alias("_s_wip"),
        F.col("story_completion_pct").alias("project_task_completion_pct"),
        F.col("total_estimated_hours").alias("project_estimated_hours"),
    )
    d = deals
    dw = d.join(w, d["opportunity_id"] == w["linked_opportunity_id"], "left")
    lr = line_rollup.withColumnRenamed("opportunity_id", "_l_opp")
    # Same key as the previous join: Spark keeps the partitioning by deal id.
    dw = dw.join(lr, dw["opportunity_id"] == lr["_l_opp"], "left")
    acc = accounts.select(F.col("account_id").alias("_a_id"), "account_name", "industry")
    dw = dw.join(acc, dw["account_id"] == acc["_a_id"], "left")
    usr = crm_users.select(F.col("sf_user_id").alias("_u_id"), F.col("full_name").alias("sales_rep_name"))
    dw = dw.join(usr, dw["owner_id"] == usr["_u_id"], "left")

    rev = F.col("_t_rev")
    m_pct = margin_pct(rev, F.col("_t_margin"))
    return dw.select(
        "opportunity_id",
        F.col("ws_id").alias("workspace_id"),
        "account_id",
        F.col("owner_id").alias("sales_rep_id"),
        "primary_product_id",
        "opportunity_name", "stage_name", "opportunity_type", "lead_source", "forecast_category",
        "is_closed", "is_won", "currency_iso_code", "fiscal_quarter", "fiscal_year",
        "record_type_name", "record_type_object", "linked_booking_opportunity_id",
        "account_name", "industry", "sales_rep_name",
        F.col("amount").alias("deal_amount"),
        "probability", "push_count",
        F.col("close_date").alias("deal_close_date"),
        F.col("created_date").alias("deal_created_date"),
        F.col("last_activity_date").alias("deal_last_activity_date"),
        _z("line_item_count", True).alias("line_item_count"),
        _z("unique_products", True).alias("unique_products"),
        _z("unique_product_families", True).alias("unique_product_families"),
        _z("total_line_item_value").alias("total_line_item_value"),
        "avg_unit_price", "avg_discount_pct", "primary_product_name", "primary_product_family",
        "primary_product_value", "all_product_families",
        "project_name", "project_status", "project_start_date", "project_due_date",
        "project_pct_complete", "project_budget", "project_spend", "project_is_over_budget",
        F.col("ws_id").isNotNull().alias("has_linked_project"),
        _z("_t_hours").alias("project_total_hours"),
        _z("_t_bhours").alias("project_billable_hours"),
        _z("_t_nbhours").alias("project_non_billable_hours"),
        _z("_t_rev").alias("project_revenue"),
        _z("_t_cost").alias("project_cost"),
        _z("_t_margin").alias("project_gross_margin"),
        "project_billability_pct", "project_avg_bill_rate", "project_avg_cost_rate",
        _z("_t_team", True).alias("project_team_size"),
        "project_first_time_entry", "project_last_time_entry", "project_active_span_days",
        "project_lead_name", "project_lead_title", "project_lead_hours",
        _z("_s_total", True).alias("project_total_tasks"),
        _z("_s_done", True).alias("project_completed_tasks"),
        _z("_s_wip", True).alias("project_in_progress_tasks"),
        "project_task_completion_pct", "project_estimated_hours",
        N.ratio(F.coalesce(rev, F.lit(0)), F.col("amount"), 2, factor=100).alias("revenue_realization_pct"),
        m_pct.alias("margin_pct"),
        F.datediff("project_start_date", "close_date").alias("days_close_to_kickoff"),
        F.datediff("project_due_date", "project_start_date").alias("planned_project_duration_days"),
        R.delivery_status(F.col("is_closed"), F.col("is_won"), F.col("project_status")).alias(
            "deal_delivery_status"
        ),
        R.deal_health(
            F.col("project_status"), F.col("project_spend"), F.col("project_budget"),
            F.col("project_due_date"), F.col("project_billability_pct"), F.col("_t_hours"),
            m_pct, rev, F.col("project_pct_complete"), F.col("ws_id"), as_of,
        ).alias("project_health_status"),
    )
