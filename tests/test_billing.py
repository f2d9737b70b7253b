"""Finance and deal-line reports on worked rows."""

import datetime as dt
from decimal import Decimal as D

from closeloop.plans import baskets, billing
from closeloop.plans.staging import time_entry_measures

ENTRY = ("id long, workspace_id long, user_id long, date_performed date, time_in_minutes long, billable boolean, approved boolean, is_invoiced boolean, "
         "rate_in_cents long, cost_rate_in_cents long, _fivetran_deleted boolean, _fivetran_synced timestamp_ntz")


def entry(key, workspace, day, minutes, rate=6000, landed=1, billable=True, approved=True, invoiced=False, deleted=False):
    return key, workspace, 1, day, minutes, billable, approved, invoiced, rate, 0, deleted, dt.datetime(2025, 1, landed)


def test_backlog_runs_through_months_without_sales(spark):
    deals = spark.createDataFrame([("a", dt.date(2024, 1, 31), D(100), True), ("b", dt.date(2024, 1, 1), None, True), ("c", dt.date(2023, 1, 1), D(9), False)],
                                  "opportunity_id string, close_date date, amount decimal(18,2), is_won boolean")
    projects = spark.createDataFrame([(1, "a"), (2, "a"), (3, "c"), (4, None)], "workspace_id long, linked_opportunity_id string")
    entries = spark.createDataFrame([entry(1, 1, dt.date(2024, 3, 2), 20), entry(1, 1, dt.date(2024, 3, 2), 20), entry(2, 2, dt.date(2024, 3, 9), 60, None),
                                     entry(3, 3, dt.date(2024, 3, 9), 60), entry(4, 4, dt.date(2025, 3, 9), 60)], ENTRY)
    found = [tuple(r) for r in billing.monthly_delivery_backlog(deals, projects, time_entry_measures(entries)).orderBy("month").collect()]
    assert found == [(dt.date(2024, 1, 1), 2, D(100), D(0), D(0), D(100)), (dt.date(2024, 2, 1), 0, D(0), D(0), D(0), D(100)),
                     (dt.date(2024, 3, 1), 0, D(0), D("1.67"), D("40.00"), D("60.00"))]
    assert billing.monthly_delivery_backlog(deals.limit(0), projects, time_entry_measures(entries)).count() == 0


def test_unbilled_time_follows_the_latest_landing(spark):
    day = dt.date(2025, 6, 30)
    rows = [entry(1, 1, day, 30), entry(1, 1, day, 30), entry(2, 1, day - dt.timedelta(30), 60), entry(3, 1, day - dt.timedelta(31), 60),
            entry(4, 1, day - dt.timedelta(91), 90, None), entry(5, 1, day, 60), entry(5, 1, day, 60, landed=2, invoiced=True), entry(6, 1, day, 60, approved=None),
            entry(7, 2, day, 60, landed=2), entry(7, 2, day, 600, landed=1), entry(8, 2, day + dt.timedelta(1), 60), entry(9, 3, day, 60, billable=False)]
    projects = spark.createDataFrame([(1, "p", "d")], "workspace_id long, project_name string, linked_opportunity_id string")
    deals = spark.createDataFrame([("d", "x")], "opportunity_id string, account_id string")
    accounts = spark.createDataFrame([("x", "Acme")], "account_id string, account_name string")
    found = {r[0]: tuple(r[1:]) for r in billing.unbilled_time_aging(spark.createDataFrame(rows, ENTRY), projects, deals, accounts, day).collect()}
    assert found == {1: ("p", "Acme", D(4), D(150), D(90), D(60), D(0), D(0), day - dt.timedelta(91)), 2: (None, None, D(1), D(60), D(60), D(0), D(0), D(0), day)}


def test_lines_against_amounts_and_baskets(spark):
    deals = spark.createDataFrame([("a", D(10), True), ("b", None, True), ("c", D(5), True), ("d", D(5), False)], "opportunity_id string, amount decimal(18,2), is_won boolean")
    lines = spark.createDataFrame([("a", "p", D(4)), ("a", "p", D(4)), ("a", "q", None), ("b", "p", D(1)), ("b", None, D(1)), ("d", "q", D(1)), ("d", "p", D(1))],
                                  "opportunity_id string, product_id string, total_price decimal(18,2)")
    found = {r[0]: tuple(r[1:]) for r in baskets.deal_line_reconciliation(deals, lines).collect()}
    assert found == {"a": (10, 3, 8, 2), "b": (None, 2, 2, None), "c": (5, 0, 0, 5), "d": (5, 2, 2, 3)}
    names = spark.createDataFrame([("p", "Pump")], "product_id string, product_name string")
    assert [tuple(r) for r in baskets.products_sold_together(deals, lines, names).collect()] == [("p", "q", "Pump", None, 1, 2, 1, 1.0)]
