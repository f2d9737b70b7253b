"""Entry points: one function per job, each taking a session and the folder of
raw tables and returning a DataFrame (nothing is collected).

Every job reads the raw tables under ``root`` and builds its result from
them, so its work grows with the data. Optional keyword arguments carry the
report parameters (as-of date, minimum group sizes, top-k) with the defaults
the reports were designed with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeloop.functions import rules as R
from closeloop.plans import analyses, audits, baskets, billing, durations, estimates, hierarchy, identity, marts, metric_cube as cubes, planning, shifts
from closeloop.plans.semantic import SemanticModel
from closeloop.plans.star import Star

AsOf = dt.date | str | None


def _star(spark: SparkSession, root: str, as_of: AsOf = None) -> Star:
    return Star.at(spark, root, as_of)


# -- staging ---------------------------------------------------------------

def stg_account(spark: SparkSession, root: str) -> DataFrame:
    """Live CRM accounts under model column names."""
    return _star(spark, root).stg_account


def stg_opportunity(spark: SparkSession, root: str) -> DataFrame:
    """Live CRM deals of the booking record type, with the record type's name and object."""
    return _star(spark, root).stg_opportunity


def stg_line_item(spark: SparkSession, root: str) -> DataFrame:
    """Live CRM deal lines under model column names."""
    return _star(spark, root).stg_line_item


def stg_product(spark: SparkSession, root: str) -> DataFrame:
    """Live CRM products, inactive ones included, under model column names."""
    return _star(spark, root).stg_product


def stg_crm_user(spark: SparkSession, root: str) -> DataFrame:
    """Every CRM login, active or not, under model column names."""
    return _star(spark, root).stg_crm_user


def stg_workspace(spark: SparkSession, root: str) -> DataFrame:
    """Live PSA projects with a status label, dollar amounts and named custom fields."""
    return _star(spark, root).stg_workspace


def stg_time_entry(spark: SparkSession, root: str) -> DataFrame:
    """Live PSA time entries with hours, dollar rates and priced revenue and cost."""
    return _star(spark, root).stg_time_entry


def stg_story(spark: SparkSession, root: str) -> DataFrame:
    """Every PSA task with hours and dollars converted; the delete flag is kept, not applied."""
    return _star(spark, root).stg_story


def stg_psa_user(spark: SparkSession, root: str) -> DataFrame:
    """Live PSA users under model column names."""
    return _star(spark, root).stg_psa_user


# -- rollups and identity ----------------------------------------------------

def line_item_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per deal: line count, distinct products and families, weighted line value, quantity, means and extremes."""
    return _star(spark, root).line_item_totals


def primary_product(spark: SparkSession, root: str) -> DataFrame:
    """Per deal: the product of its highest-priced line and that line's share of the deal's line value."""
    return _star(spark, root).primary_product


def workspace_time_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per workspace: entries, contributors, days, hours, revenue, cost, margin, rates and dates of live time."""
    return _star(spark, root).workspace_time_totals


def workspace_top_contributor(spark: SparkSession, root: str) -> DataFrame:
    """Per workspace: the person with the most live hours there (the project lead)."""
    return _star(spark, root).workspace_top_contributor


def story_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per workspace: tasks by state, completion, estimates and logged hours."""
    return _star(spark, root).story_summary


def account_deal_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per account: booking deals by outcome, won revenue, open pipeline and win rate."""
    return _star(spark, root).account_deal_stats


def product_sales_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per product: how often and for how much it sold on live lines of any deal."""
    return _star(spark, root).product_sales_stats


def user_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per PSA user: hours, billable hours, projects touched and utilization."""
    return _star(spark, root).user_utilization


def user_identity_match(spark: SparkSession, root: str) -> DataFrame:
    """CRM logins and PSA users matched into people by lower-cased e-mail, unmatched people kept."""
    return _star(spark, root).user_identity_match


def identity_match_summary(spark: SparkSession, root: str) -> DataFrame:
    """People per match status, and the PSA users and hours the e-mail match leaves out."""
    s = _star(spark, root)
    return identity.identity_match_summary(s.user_identity_match, s.stg_psa_user, s.user_utilization)


# -- marts -----------------------------------------------------------------

def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: live accounts with deal counts, revenue, pipeline and win rate."""
    return _star(spark, root).dim_customer


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: live products with sales counts, revenue, quantity and mean price."""
    return _star(spark, root).dim_product


def dim_user(spark: SparkSession, root: str) -> DataFrame:
    """People dimension: matched identities with their PSA hours, projects and utilization."""
    return _star(spark, root).dim_user


def dim_project(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Project dimension: live workspaces with budget, overdue flag, health, time totals, lead and tasks."""
    return _star(spark, root, as_of).dim_project


def fact_deal_delivery(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """The deal-delivery fact: one row per deal and linked live workspace, sale to delivery."""
    return _star(spark, root, as_of).fact_deal_delivery


# -- per-row business rules ------------------------------------------------------

def project_health(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Per live workspace: overdue flag and health label as of a date."""
    s = _star(spark, root, as_of)
    return marts.project_health(s.workspace_rollups, s.as_of)


def deal_delivery_status(spark: SparkSession, root: str) -> DataFrame:
    """Per fact row: where the deal stands between sale and delivery."""
    f = _star(spark, root).without_measures.fact_deal_delivery
    return f.select("opportunity_id", "workspace_id", "deal_delivery_status")


def deal_health_status(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Per fact row: delivery health as of a date, by the fact's own rule."""
    f = _star(spark, root, as_of).fact_deal_delivery
    return f.select("opportunity_id", "workspace_id", "project_health_status")


def deal_realization_margin(spark: SparkSession, root: str) -> DataFrame:
    """Per fact row: delivered revenue as a share of the deal amount, and delivery margin."""
    f = _star(spark, root).fact_deal_delivery
    return f.select("opportunity_id", "workspace_id", "revenue_realization_pct", "margin_pct")


def deal_delivery_timing(spark: SparkSession, root: str) -> DataFrame:
    """Per fact row: days from close to kickoff, planned length and handoff-speed bucket."""
    f = _star(spark, root).without_measures.fact_deal_delivery
    return f.select(
        "opportunity_id", "workspace_id", "days_close_to_kickoff", "planned_project_duration_days",
        R.handoff_bucket(F.col("days_close_to_kickoff")).alias("handoff_speed"),
    )


# -- the twelve analyses ------------------------------------------------------------

def rep_sales_performance(spark: SparkSession, root: str, min_deals: int = 5, k: int = 15) -> DataFrame:
    """Per sales rep: deals by outcome, win rate, won revenue, pipeline and pushes; top reps by won revenue."""
    return analyses.rep_sales_performance(_star(spark, root).without_measures.fact_deal_delivery, min_deals, k)


def product_sales_performance(spark: SparkSession, root: str, min_rows: int = 10, k: int = 15) -> DataFrame:
    """Per primary product of closed deals: wins, win rate, won revenue, size, discount and composition."""
    s = _star(spark, root).without_measures
    return analyses.product_sales_performance(s.fact_deal_delivery, s.dim_product, min_rows, k)


def delivery_by_status(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Per project status: projects, completion, hours, billability, money, team size and task completion."""
    return analyses.delivery_by_status(_star(spark, root, as_of).dim_project)


def lead_productivity(spark: SparkSession, root: str, as_of: AsOf = None,
                      min_projects: int = 10, k: int = 15) -> DataFrame:
    """Per project lead: projects led and completed, hours, revenue, margin, team size and overruns."""
    return analyses.lead_productivity(_star(spark, root, as_of).dim_project, min_projects, k)


def revenue_leakage(spark: SparkSession, root: str, as_of: AsOf = None,
                    gap: int = 10000, k: int = 15) -> DataFrame:
    """Won, delivered deals whose delivered revenue is furthest from the sold amount."""
    return analyses.revenue_leakage(_star(spark, root, as_of).fact_deal_delivery, gap, k)


def handoff_efficiency(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """How the days from close to kickoff relate to margin, overruns, progress and risk, by speed bucket."""
    return analyses.handoff_efficiency(_star(spark, root, as_of).fact_deal_delivery)


def full_cycle_reps(spark: SparkSession, root: str, as_of: AsOf = None,
                    min_rows: int = 20, k: int = 15) -> DataFrame:
    """Per matched CRM person: win rate with delivery margin, health and revenue of won deals."""
    s = _star(spark, root, as_of)
    return analyses.full_cycle_reps(s.fact_deal_delivery, s.dim_user, min_rows, k)


def customer_value(spark: SparkSession, root: str, as_of: AsOf = None,
                   min_deals: int = 3, k: int = 15) -> DataFrame:
    """Per customer: won bookings with delivery revenue, margin and risk; top customers by bookings."""
    s = _star(spark, root, as_of)
    return analyses.customer_value(s.fact_deal_delivery, s.dim_customer, min_deals, k)


def product_delivery_success(spark: SparkSession, root: str, as_of: AsOf = None,
                             min_rows: int = 5, k: int = 15) -> DataFrame:
    """Per primary product of won, delivered deals: size, revenue, margin, progress, overruns and health."""
    s = _star(spark, root, as_of)
    return analyses.product_delivery_success(s.fact_deal_delivery, s.dim_product, min_rows, k)


def rep_lead_partnerships(spark: SparkSession, root: str, as_of: AsOf = None,
                          min_rows: int = 3, k: int = 15) -> DataFrame:
    """Per sales rep, project lead and status: deals done together, value, revenue, margin and health."""
    s = _star(spark, root, as_of)
    return analyses.rep_lead_partnerships(s.fact_deal_delivery, s.dim_project, min_rows, k)


def industry_performance(spark: SparkSession, root: str, as_of: AsOf = None, min_rows: int = 50) -> DataFrame:
    """Per customer industry: deals, win rate, bookings, delivered projects, revenue, margin and health."""
    s = _star(spark, root, as_of)
    return analyses.industry_performance(s.fact_deal_delivery, s.dim_customer, min_rows)


def deal_type_lifecycle(spark: SparkSession, root: str, as_of: AsOf = None,
                        min_rows: int = 100, k: int = 15) -> DataFrame:
    """Per deal type and forecast category: wins, bookings, delivery, realization, margin and overruns."""
    return analyses.deal_type_lifecycle(_star(spark, root, as_of).fact_deal_delivery, min_rows, k)


# -- planning ---------------------------------------------------------------------

def deal_stage_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Per stage and deal type: days from creation to close and how often deals are pushed, for forecasts."""
    return planning.deal_stage_velocity(_star(spark, root).stg_opportunity)


def rep_quota_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Per sales rep and fiscal quarter: won bookings against the quota, also where only one of them exists."""
    s = _star(spark, root)
    return planning.rep_quota_attainment(s.raw.table("sales_quota"), s.stg_opportunity, s.stg_crm_user)


def project_budget_burn(spark: SparkSession, root: str) -> DataFrame:
    """Per live project: budget and hours used against tasks completed, flagging budget that burns too fast."""
    s = _star(spark, root)
    return planning.project_budget_burn(s.stg_workspace, s.time_rollup, s.story_summary)


def time_to_close_curve(spark: SparkSession, root: str, as_of: dt.date = durations.CLOSED_UNTIL) -> DataFrame:
    """Per deal type: the share of deals still open, and the share won, after any number of days."""
    return durations.time_to_close_curve(_star(spark, root).stg_opportunity, as_of)


def lead_peak_projects(spark: SparkSession, root: str) -> DataFrame:
    """Per project lead: the most projects running at the same time, and when, to spot overloaded leads."""
    return durations.lead_peak_projects(_star(spark, root).dim_project)


def margin_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Per quarter and customer: how hours, the mix of customers and the margin per hour changed the delivery margin."""
    s = _star(spark, root)
    return shifts.margin_change_drivers(s.stg_time_entry, s.stg_workspace, s.stg_opportunity)


def billability_shifts(spark: SparkSession, root: str, penalty: float = shifts.RUN_PENALTY) -> DataFrame:
    """Per project: the weeks between which its billable share of hours moved to a new level."""
    return shifts.billability_shifts(_star(spark, root).time_entry_measures, penalty)


def monthly_delivery_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month: what was sold, what was delivered on it, and the sold work not yet delivered."""
    s = _star(spark, root)
    return billing.monthly_delivery_backlog(s.stg_opportunity, s.stg_workspace, s.time_entry_measures)


def unbilled_time_aging(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Per project: approved billable time not yet invoiced, by age, for finance to bill."""
    s = _star(spark, root, as_of)
    return billing.unbilled_time_aging(s.raw.table("psa_time_entry"), s.stg_workspace, s.stg_opportunity, s.stg_account, s.as_of)


def deal_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per deal: the sold amount against the plain total of its lines, each counted once."""
    s = _star(spark, root)
    return baskets.deal_line_reconciliation(s.stg_opportunity, s.stg_line_item)


def products_sold_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products won in one deal, and how much more often than chance, to guide bundles."""
    s = _star(spark, root)
    return baskets.products_sold_together(s.stg_opportunity, s.stg_line_item, s.stg_product)


# -- semantic model -----------------------------------------------------------------

def semantic_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Example row query of the semantic model: deal, customer, stage and amount for a few fact rows."""
    model = SemanticModel(_star(spark, root))
    return model.rows(["opportunity_name", "account_name", "stage_name", "deal_amount"], n)


def semantic_metrics(spark: SparkSession, root: str, as_of: AsOf = None,
                     dimensions: tuple[str, ...] = ("customer.industry", "opportunity_type"),
                     metrics: tuple[str, ...] = ("total_deal_value", "deal_count", "won_deal_count",
                                                 "win_rate_pct", "avg_margin_pct"),
                     filters: tuple[str, ...] = ("has_project",)) -> DataFrame:
    """Semantic query: chosen dimensions of the star, chosen named metrics and filters, one row per tuple."""
    model = SemanticModel(_star(spark, root, as_of))
    return model.query(list(dimensions), list(metrics), list(filters))


def semantic_synonyms(spark: SparkSession, root: str, as_of: AsOf = None,
                      dimensions: tuple[str, ...] = ("vertical", "deal_type"),
                      metrics: tuple[str, ...] = ("bookings", "opportunity_count")) -> DataFrame:
    """A semantic query whose fields and metrics are named by synonyms (vertical, bookings, ...)."""
    model = SemanticModel(_star(spark, root, as_of))
    return model.query(list(dimensions), list(metrics))


def metric_totals(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """All twelve named metrics over the whole fact, as one row."""
    return SemanticModel(_star(spark, root, as_of)).metric_totals()


def metric_cube(spark: SparkSession, root: str, as_of: AsOf = None, path: str | None = None) -> DataFrame:
    """The twelve named metrics for every combination of four common dimensions, stored so that dashboards need not read the fact."""
    return cubes.all_groupings(cubes.store_cube(spark, _star(spark, root, as_of).fact_deal_delivery, path))


def metrics_by_time_dimension(spark: SparkSession, root: str, as_of: AsOf = None,
                              time_field: str = "deal_close_date") -> DataFrame:
    """The twelve named metrics per value of one date or timestamp field."""
    return SemanticModel(_star(spark, root, as_of)).metrics_by_time(time_field)


def metrics_by_dimension_date(spark: SparkSession, root: str, as_of: AsOf = None,
                              time_field: str = "dim_customer.created_date") -> DataFrame:
    """The twelve named metrics per date of a customer or project, such as bookings by customer age."""
    return SemanticModel(_star(spark, root, as_of)).metrics_by_dimension_date(time_field)


def metrics_by_named_filter(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """For each named filter, the rows it keeps and the twelve metrics over them."""
    return SemanticModel(_star(spark, root, as_of)).metrics_by_filter()


def semantic_star_join(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Fact rows widened with dimension fields through the declared many-to-one relationships."""
    model = SemanticModel(_star(spark, root, as_of))
    return model.star_join({
        "customer_annual_revenue": "customer.annual_revenue",
        "rep_department": "user.department",
        "product_family_dim": "product.product_family",
        "project_health_dim": "project.health_status",
    })


def relationship_integrity(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Per declared relationship: matched, unmatched and NULL keys, and duplicate dimension keys."""
    return SemanticModel(_star(spark, root, as_of)).relationship_integrity()


# -- audits, hierarchies and estimates ------------------------------------------------

def source_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Before a build, per raw table: rows, id uniqueness, NULL ids, copies and soft-delete flags."""
    return audits.source_key_audit(_star(spark, root).raw)


def mart_grain_check(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """After a build: fact row count against the deal-workspace links, and unique dimension keys."""
    return audits.mart_grain_check(_star(spark, root, as_of))


def cross_system_link_audit(spark: SparkSession, root: str) -> DataFrame:
    """The deal ids typed on PSA workspaces: matches, short ids, misses and deals with several workspaces."""
    return audits.cross_system_link_audit(_star(spark, root))


def account_ultimate_parent(spark: SparkSession, root: str) -> DataFrame:
    """Per live account: its top-level parent account, the depth, and whether the links loop."""
    return hierarchy.account_ultimate_parent(_star(spark, root).stg_account)


def parent_account_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Deals rolled up to each top-level parent account: family size, deals, wins, bookings, pipeline."""
    s = _star(spark, root)
    families = hierarchy.account_ultimate_parent(s.stg_account)
    return hierarchy.parent_account_bookings(families, s.stg_account, s.stg_opportunity)


def manager_chain(spark: SparkSession, root: str) -> DataFrame:
    """Per CRM user: the top of their management chain, the depth, and whether the links loop."""
    return hierarchy.manager_chain(_star(spark, root).stg_crm_user)


def sales_team_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Per sales manager: size and deals of everyone below them, for forecast reviews at every level."""
    s = _star(spark, root)
    return hierarchy.sales_team_bookings(s.stg_crm_user, s.stg_opportunity)


def approx_unique_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct people logging live time per workspace, for very large tables."""
    return estimates.approx_unique_contributors(_star(spark, root).stg_time_entry)


def approx_deal_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile deal amount per deal type."""
    return estimates.approx_deal_size_quantiles(_star(spark, root).stg_opportunity)


# -- streams ---------------------------------------------------------------------------

def time_entry_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-workspace time totals kept current from the time-entry table read as a stream."""
    from closeloop.streaming import time_entries

    return time_entries.time_entry_stream_totals(spark, root)


def workspace_daily_hours_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hours per workspace and day worked, kept current from the time-entry stream."""
    from closeloop.streaming import time_entries

    return time_entries.workspace_daily_hours_stream(spark, root)


def deal_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The staged deal table kept current by upserting streamed CRM deal rows, latest landing winning."""
    from closeloop.streaming import deals

    return deals.deal_stream_upsert(spark, root)


# -- builds ------------------------------------------------------------------------------

def star_refresh(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Full build: stage, roll up and store the five marts for one as-of date; returns their row counts."""
    from closeloop.plans import refresh

    return refresh.star_refresh(spark, root, as_of)


def star_incremental_refresh(spark: SparkSession, root: str, as_of: AsOf = None) -> DataFrame:
    """Build up to a landing cut-off, then refresh with later rows; equals a full build."""
    from closeloop.plans import refresh

    return refresh.star_incremental_refresh(spark, root, as_of)


# -- scoring ------------------------------------------------------------------------------

def deal_win_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Learn from closed booking deals which get won; score every open booking deal."""
    from closeloop.plans import scoring

    return scoring.deal_win_scoring(spark, root)
