"""Time to close and peak projects on worked rows."""

import datetime as dt

import pytest

from closeloop.plans import durations


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def test_time_to_close_curve(spark):
    rows = [("New", day(0), day(10), True, True), ("New", day(0), day(20), True, False), ("New", day(0), day(20), True, True), ("New", day(5), day(99), False, False),
            ("New", day(15), day(40), True, True), ("New", day(90), day(1), True, None), ("New", day(101), day(102), True, True), (None, day(0), day(3), None, True)]
    deals = spark.createDataFrame([(t, dt.datetime.combine(a, dt.time(23)), b, c, w) for t, a, b, c, w in rows],
                                  "opportunity_type string, created_date timestamp_ntz, close_date date, is_closed boolean, is_won boolean")
    found = {r.days: tuple(r)[2:] for r in durations.time_to_close_curve(deals, day(30)).collect()}
    # On day 30 two deals are open, after 25 and 15 days; three do not exist yet or never closed.
    assert {d: r[:3] for d, r in found.items()} == {10: (5, 1, 1), 20: (3, 2, 1)}
    assert found[10][3:] == pytest.approx((4 / 5, 1 / 5)) and found[20][3:] == pytest.approx((4 / 15, 1 / 5 + 4 / 15))


def test_lead_peak_projects(spark):
    rows = [("Ann", 0, 10), ("Ann", 10, 12), ("Ann", 13, 13), ("Ann", 20, 30), ("Ann", 25, 26), ("Bo", 1, 1), (None, 1, 5), ("Cy", 0, 4), ("Cy", 5, 9)]
    projects = spark.createDataFrame([(w, day(a), day(b)) for w, a, b in rows], "top_contributor_name string, first_time_entry_date date, last_time_entry_date date")
    found = {r[0]: tuple(r)[1:] for r in durations.lead_peak_projects(projects).collect()}
    assert found == {"Ann": (5, 2, day(10), day(26), 3), "Bo": (1, 1, day(1), day(1), 1), "Cy": (2, 1, day(0), day(9), 10)}
