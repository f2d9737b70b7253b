"""Business rules as Column expressions.

Each rule is an ordered CASE: the first true branch wins, and a condition that
evaluates to NULL falls through to the next branch, exactly like SQL CASE.
Labels are case-sensitive and are part of the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# PSA status codes and the labels the project dimension shows for them.
PROJECT_STATUS_LABELS = {0: "not started", 1: "active", 2: "on hold", 3: "completed", 4: "cancelled"}

# Statuses that end a project: health reports the status itself.
FINAL_STATUSES = ["completed", "cancelled", "archived"]

AT_RISK_PREFIX = "At Risk"
OVER_BUDGET = "At Risk - Over Budget"
OVERDUE = "At Risk - Overdue"
LOW_BILLABILITY = "At Risk - Low Billability"
LOW_MARGIN = "At Risk - Low Margin"

# Handoff-speed buckets: (upper bound in days, label); beyond the last bound
# (or unknown) a deal is "5. Over 2 months". Negative lags fall in the first.
HANDOFF_BUCKETS = [
    (7, "1. Within 1 week"),
    (14, "2. 1-2 weeks"),
    (30, "3. 2-4 weeks"),
    (60, "4. 1-2 months"),
]
HANDOFF_SLOWEST = "5. Over 2 months"

MATCHED, CRM_ONLY, PSA_ONLY = "Matched", "Salesforce Only", "Mavenlink Only"


def _lit_date(as_of: dt.date) -> Column:
    return F.lit(as_of).cast("date")


def project_status(archived: Column, status_key: Column) -> Column:
    expr = F.when(archived, F.lit("archived"))
    for code, label in PROJECT_STATUS_LABELS.items():
        expr = expr.when(status_key == code, F.lit(label))
    return expr.otherwise(F.lit("unknown"))


def project_overdue(due_date: Column, status: Column, as_of: dt.date) -> Column:
    """Active and past due as of ``as_of``; false (never NULL) otherwise."""
    return F.coalesce((due_date < _lit_date(as_of)) & (status == "active"), F.lit(False))


def project_health(
    status: Column,
    budget_used: Column,
    budget: Column,
    due_date: Column,
    billability_pct: Column,
    total_hours: Column,
    pct_complete: Column,
    as_of: dt.date,
) -> Column:
    """Health label of the project dimension; it never says 'On Track'."""
    return (
        F.when(status.isin(FINAL_STATUSES), status)
        .when(budget_used > budget, F.lit(OVER_BUDGET))
        .when(due_date < _lit_date(as_of), F.lit(OVERDUE))
        .when((F.coalesce(billability_pct, F.lit(0)) < 50) & (total_hours > 10), F.lit(LOW_BILLABILITY))
        .when(pct_complete > 0, F.lit("In Progress"))
        .otherwise(F.lit("Not Started"))
    )


def deal_health(
    status: Column,
    budget_used: Column,
    budget: Column,
    due_date: Column,
    billability_pct: Column,
    total_hours: Column,
    margin_pct: Column,
    total_revenue: Column,
    pct_complete: Column,
    workspace_id: Column,
    as_of: dt.date,
) -> Column:
    """Health label of a fact row; unlike the project rule it checks the
    overdue date only for active projects and knows margin and 'On Track'."""
    return (
        F.when(status.isin(FINAL_STATUSES), status)
        .when(budget_used > budget, F.lit(OVER_BUDGET))
        .when((due_date < _lit_date(as_of)) & (status == "active"), F.lit(OVERDUE))
        .when((billability_pct < 50) & (total_hours > 10), F.lit(LOW_BILLABILITY))
        .when((margin_pct < 20) & (total_revenue > 0), F.lit(LOW_MARGIN))
        .when(pct_complete > 0, F.lit("On Track"))
        .when(workspace_id.isNull(), F.lit("No Project"))
        .otherwise(F.lit("Not Started"))
    )


def delivery_status(is_closed: Column, is_won: Column, status: Column) -> Column:
    return (
        F.when(~is_closed, F.lit("Open"))
        .when(is_won & (status == "completed"), F.lit("Delivered"))
        .when(is_won & (status == "active"), F.lit("In Delivery"))
        .when(is_won & status.isNull(), F.lit("Won - No Project"))
        .when(is_won, F.concat(F.lit("Won - "), F.coalesce(status, F.lit("Unknown"))))
        .otherwise(F.lit("Lost"))
    )


def handoff_bucket(days: Column) -> Column:
    expr = None
    for bound, label in HANDOFF_BUCKETS:
        expr = F.when(days <= bound, F.lit(label)) if expr is None else expr.when(days <= bound, F.lit(label))
    return expr.otherwise(F.lit(HANDOFF_SLOWEST))


def match_status(sf_user_id: Column, ml_user_id: Column) -> Column:
    return (
        F.when(sf_user_id.isNotNull() & ml_user_id.isNotNull(), F.lit(MATCHED))
        .when(sf_user_id.isNotNull(), F.lit(CRM_ONLY))
        .otherwise(F.lit(PSA_ONLY))
    )


def is_at_risk(label: Column) -> Column:
    return label.startswith(AT_RISK_PREFIX)
