"""Planning reports on worked rows."""

import datetime as dt
from decimal import Decimal

from closeloop.plans import planning


def test_stage_velocity(spark):
    rows = [("Won", "New", dt.date(2024, 1, 11), dt.datetime(2024, 1, 1, 23), 2), ("Won", "New", dt.date(2024, 1, 2), dt.datetime(2024, 1, 1), 0),
            ("Won", "New", dt.date(2023, 12, 31), dt.datetime(2024, 1, 1), None), ("Won", None, dt.date(2024, 1, 4), dt.datetime(2024, 1, 1), None),
            ("won", "New", dt.date(2024, 1, 4), dt.datetime(2024, 1, 1), 1), ("won", "New", dt.date(2024, 1, 5), dt.datetime(2024, 1, 1), 0)]
    deals = spark.createDataFrame(rows, "stage_name string, opportunity_type string, close_date date, created_date timestamp_ntz, push_count int")
    found = {(r[0], r[1]): tuple(r[2:]) for r in planning.deal_stage_velocity(deals).collect()}
    assert found == {("Won", "New"): (3, 10 / 3, 1.0, 1.0, 50.0), ("Won", None): (1, 3.0, 3.0, None, None), ("won", "New"): (2, 3.5, 3.5, 0.5, 50.0)}


def test_quota_attainment(spark):
    quotas = spark.createDataFrame([("a", 2024, 1, Decimal(100), False), ("a", 2024, 1, Decimal(50), False), ("a", 2024, 1, Decimal(9), None), ("a", 2024, 2, None, False),
                                    ("b", 2024, 1, Decimal(0), False), ("c", 2024, 1, Decimal(7), True), (None, 2024, 1, Decimal(7), False), ("d", 2024, 1, Decimal(3), False)],
                                   "owner_id string, fiscal_year int, fiscal_quarter int, quota_amount decimal(18,2), is_deleted boolean")
    deals = spark.createDataFrame([("a", 2024, 1, Decimal(80), True), ("a", 2024, 1, None, True), ("a", 2024, 1, Decimal(500), False), ("b", 2024, 1, Decimal(5), True),
                                   ("a", 2024, 3, Decimal(5), True), (None, 2024, 1, Decimal(5), True)],
                                  "owner_id string, fiscal_year int, fiscal_quarter int, amount decimal(18,2), is_won boolean")
    users = spark.createDataFrame([("a", "Ann"), ("b", "Bo")], "sf_user_id string, full_name string")
    found = {(r[0], r[3]): (r[1], *r[4:]) for r in planning.rep_quota_attainment(quotas, deals, users).collect()}
    assert found == {("a", 1): ("Ann", 150, 2, 80, Decimal("53.33")), ("a", 2): ("Ann", None, 0, 0, None), ("a", 3): ("Ann", None, 1, 5, None),
                     ("b", 1): ("Bo", 0, 1, 5, None), ("d", 1): (None, 3, 0, 0, 0)}


def test_budget_burn(spark):
    projects = spark.createDataFrame([(1, "p", "Active", Decimal(200), Decimal(101)), (2, "q", "Active", Decimal(0), Decimal(5)), (3, "r", None, Decimal(3), None)],
                                     "workspace_id long, project_name string, project_status string, budget_dollars decimal(20,2), budget_used_dollars decimal(20,2)")
    hours = spark.createDataFrame([(1, Decimal(10))], "workspace_id long, total_hours decimal(38,2)")
    tasks = spark.createDataFrame([(1, Decimal(30), Decimal("50.00"), 4, 2), (3, None, Decimal(0), 1, 0)],
                                  "workspace_id long, total_estimated_hours decimal(38,2), story_completion_pct decimal(38,2), total_stories long, completed_stories long")
    found = {r.workspace_id: (r.budget_used_pct, r.total_hours, r.hours_used_pct, r.total_stories, r.burns_too_fast) for r in planning.project_budget_burn(projects, hours, tasks).collect()}
    assert found == {1: (Decimal("50.50"), 10, Decimal("33.33"), 4, True), 2: (None, 0, None, 0, False), 3: (0, 0, None, 1, False)}
