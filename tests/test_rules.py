"""Every branch of the business rules, including NULL conditions that fall
through to the next branch."""

import datetime as dt

from pyspark.sql import functions as F

from closeloop.functions import rules as R

AS_OF = dt.date(2025, 6, 1)


def _eval(spark, schema, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_project_status(spark):
    rows = [(True, 1), (False, 0), (None, 1), (False, 2), (False, 3), (False, 4), (False, 7), (None, None)]
    got = _eval(spark, "a boolean, k int", rows, R.project_status(F.col("a"), F.col("k")))
    assert got == ["archived", "not started", "active", "on hold", "completed", "cancelled", "unknown", "unknown"]


def test_handoff_buckets(spark):
    rows = [(-5,), (7,), (8,), (14,), (15,), (30,), (31,), (60,), (61,), (None,)]
    got = _eval(spark, "d int", rows, R.handoff_bucket(F.col("d")))
    assert got == ["1. Within 1 week", "1. Within 1 week", "2. 1-2 weeks", "2. 1-2 weeks", "3. 2-4 weeks",
                   "3. 2-4 weeks", "4. 1-2 months", "4. 1-2 months", "5. Over 2 months", "5. Over 2 months"]


def test_delivery_status(spark):
    rows = [(False, True, "completed"), (True, True, "completed"), (True, True, "active"),
            (True, True, None), (True, True, "on hold"), (True, False, "active"), (None, False, None),
            (None, True, None)]
    got = _eval(spark, "c boolean, w boolean, s string", rows,
                R.delivery_status(F.col("c"), F.col("w"), F.col("s")))
    assert got == ["Open", "Delivered", "In Delivery", "Won - No Project", "Won - on hold", "Lost", "Lost",
                   "Won - No Project"]


def test_project_health_and_overdue(spark):
    d_past, d_future = dt.date(2025, 1, 1), dt.date(2026, 1, 1)
    schema = "s string, used int, budget int, due date, bill int, h int, pc int"
    rows = [
        ("archived", 9, 1, d_past, None, None, 0),
        ("active", 9, 1, d_future, None, None, 0),
        ("on hold", None, 1, d_past, None, None, 0),   # NULL spend falls through to overdue
        ("active", 1, 9, d_future, None, 11, 0),       # NULL billability read as 0
        ("active", 1, 9, d_future, 60, 11, 5),
        ("active", None, None, None, None, None, None),
    ]
    expr = R.project_health(F.col("s"), F.col("used"), F.col("budget"), F.col("due"), F.col("bill"),
                            F.col("h"), F.col("pc"), AS_OF)
    got = _eval(spark, schema, rows, expr)
    assert got == ["archived", "At Risk - Over Budget", "At Risk - Overdue", "At Risk - Low Billability",
                   "In Progress", "Not Started"]
    over = _eval(spark, schema, rows, R.project_overdue(F.col("due"), F.col("s"), AS_OF))
    assert over == [False, False, False, False, False, False]
    over2 = _eval(spark, "due date, s string", [(d_past, "active"), (None, "active"), (d_past, None)],
                  R.project_overdue(F.col("due"), F.col("s"), AS_OF))
    assert over2 == [True, False, False]


def test_deal_health(spark):
    d_past = dt.date(2025, 1, 1)
    schema = "s string, used int, budget int, due date, bill int, h int, m int, rev int, pc int, ws long"
    rows = [
        ("cancelled", None, None, None, None, None, None, None, None, 1),
        ("on hold", None, None, d_past, None, None, None, None, None, 1),   # overdue only when active
        ("active", None, None, d_past, None, None, None, None, None, 1),
        ("active", None, None, None, None, 20, None, None, None, 1),        # NULL billability not filled
        ("active", None, None, None, 40, 20, None, None, None, 1),
        ("active", None, None, None, None, None, 10, 5, None, 1),
        ("active", None, None, None, None, None, 30, 5, 10, 1),
        (None, None, None, None, None, None, None, None, None, None),
        ("not started", None, None, None, None, None, None, None, 0, 2),
    ]
    expr = R.deal_health(*[F.col(c) for c in ("s", "used", "budget", "due", "bill", "h", "m", "rev", "pc", "ws")],
                         AS_OF)
    got = _eval(spark, schema, rows, expr)
    assert got == ["cancelled", "Not Started", "At Risk - Overdue", "Not Started", "At Risk - Low Billability",
                   "At Risk - Low Margin", "On Track", "No Project", "Not Started"]


def test_match_status(spark):
    rows = [("a", 1), ("a", None), (None, 1)]
    got = _eval(spark, "s string, m long", rows, R.match_status(F.col("s"), F.col("m")))
    assert got == ["Matched", "Salesforce Only", "Mavenlink Only"]
