"""Margin effects equal plain sums over the entries and add up; runs of weeks are
the cheapest of all possible cuts."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from closeloop import jobs
from closeloop.plans import shifts
from oracle import duck


def _quarter(day):
    return dt.date(day.year, day.month - (day.month - 1) % 3, 1)


def test_margin_effects_equal_plain_sums(spark, odd_dir):
    got = {(r.quarter, r.account_id): r for r in jobs.margin_change_drivers(spark, odd_dir).collect()}
    deals = {r.opportunity_id: r.account_id for r in jobs.stg_opportunity(spark, odd_dir).collect()}
    account = {r.workspace_id: deals.get(r.linked_opportunity_id) for r in jobs.stg_workspace(spark, odd_dir).collect()}
    margin, minutes = defaultdict(Fraction), defaultdict(int)
    for r in jobs.stg_time_entry(spark, odd_dir).where("date_performed IS NOT NULL").collect():
        key = _quarter(r.date_performed), account.get(r.workspace_id)
        margin[key] += Fraction(r.revenue_dollars or 0) - Fraction(r.cost_dollars or 0)
        minutes[key] += r.time_in_minutes or 0
    expected = set()
    for q in {q for q, _ in minutes}:
        before = _quarter(q - dt.timedelta(days=1))
        old = sum(h for (p, _), h in minutes.items() if p == before)
        new = sum(h for (p, _), h in minutes.items() if p == q)
        for a in {a for p, a in minutes if p in (before, q)} if old else ():
            expected.add((q, a))
            row, m0 = got[q, a], margin[before, a] if (before, a) in minutes else Fraction(0)
            assert abs(Fraction(row.margin_before) - m0) <= Fraction(1, 200)
            assert abs(Fraction(row.volume_effect) - m0 * (new - old) / old) <= Fraction(1, 200)
            assert row.volume_effect + row.mix_effect + row.rate_effect == row.margin_after - row.margin_before
    assert set(got) == expected and expected


def test_margin_effects_of_worked_customers():
    # 10 of 40 minutes become 30 of 60, at 2 instead of 1 a minute.
    effects = shifts.margin_effects(Decimal(10), Decimal(60), 10, 30, Decimal(40), 40, 60)
    assert effects == [10, 60, 5, 15, 30]
    # A new customer's hours are priced at last quarter's margin of all.
    assert shifts.margin_effects(Decimal(0), Decimal(25), 0, 20, Decimal(40), 40, 60) == [0, 25, 0, 20, 5]
    assert shifts.margin_effects(Decimal("-0.005"), Decimal("0.005"), 1, 1, Decimal(1), 1, 1)[:2] == [Decimal("-0.01"), Decimal("0.01")]


def _cost(hours, billable, cuts):
    bounds = [0, *cuts, len(hours)]
    total = 0
    for a, b in zip(bounds, bounds[1:]):
        level = billable[a:b].sum() / hours[a:b].sum()
        total += shifts.RUN_PENALTY + (hours[a:b] * (billable[a:b] / hours[a:b] - level) ** 2).sum()
    return total


@pytest.mark.parametrize("seed", range(8))
def test_runs_are_the_cheapest_cut(seed):
    pick = np.random.default_rng(seed)
    hours = pick.uniform(1, 80, 9)
    billable = hours * np.clip(pick.choice([0, 0.5, 1], 9) + pick.normal(0, 0.05, 9), 0, 1)
    runs = shifts.level_runs(hours, billable)
    assert [a for a, _ in runs[1:]] == [b + 1 for _, b in runs[:-1]] and (runs[0][0], runs[-1][1]) == (0, 8)
    least = min(_cost(hours, billable, cuts) for n in range(9) for cuts in combinations(range(1, 9), n))
    assert _cost(hours, billable, [a for a, _ in runs[1:]]) == pytest.approx(least, rel=1e-9)


def test_projects_are_cut_together_as_they_are_alone():
    # Made-up projects of 1 to 300 weeks, more than one block of them.
    pick = np.random.default_rng(5)
    lengths = np.append(pick.integers(1, 60, 1500), [300, 1, 299])
    projects = np.cumsum(lengths) - lengths
    hours = pick.uniform(1, 80, lengths.sum())
    billable = hours * np.clip(np.repeat(pick.choice([0, 0.5, 1], len(hours) // 7 + 1), 7)[: len(hours)] + pick.normal(0, 0.1, len(hours)), 0, 1)
    together = shifts.run_starts(hours, billable, projects)
    alone = [a + p for p, n in zip(projects, lengths) for a, _ in shifts.level_runs(hours[p : p + n], billable[p : p + n])]
    assert together.tolist() == alone and len(alone) > 2 * len(projects)


def test_python_is_called_for_many_projects_at_once(spark, monkeypatch):
    # Made-up entries of 3000 projects with one week each. Calls are counted in the tasks.
    calls, found = spark.sparkContext.accumulator(0), shifts.run_starts

    def counted(*args):
        calls.add(1)
        return found(*args)

    monkeypatch.setattr(shifts, "run_starts", counted)
    table = spark.range(3000).selectExpr("id AS workspace_id", "DATE'2024-01-01' AS date_performed", "true AS is_billable", "60L AS minutes")
    assert shifts.billability_shifts(table).count() == 3000
    assert 0 < calls.value <= 100


def test_every_week_lies_in_one_run(spark, odd_dir):
    weeks = duck(odd_dir).sql("""
        SELECT workspace_id, date_trunc('week', date_performed)::DATE, sum(time_in_minutes) / 60
        FROM psa_time_entry WHERE NOT _fivetran_deleted AND date_performed IS NOT NULL
        GROUP BY ALL HAVING sum(time_in_minutes) > 0""").fetchall()
    hours = defaultdict(float)
    runs = jobs.billability_shifts(spark, odd_dir).collect()
    for workspace, week, logged in weeks:
        (run,) = [r for r in runs if r.workspace_id == workspace and r.first_week <= week <= r.last_week]
        hours[run.workspace_id, run.first_week] += logged
    assert hours == pytest.approx({(r.workspace_id, r.first_week): r.hours for r in runs}) and runs


def test_a_steady_share_is_one_run(spark):
    # Made-up entries: one project that is always half billable, one that stops billing.
    day = dt.date(2024, 1, 1)
    rows = [(w, day + dt.timedelta(weeks=n), b, 1200) for w in (1, None) for n in range(20) for b in (True, False)]
    rows += [(2, day + dt.timedelta(weeks=n), n < 10, 2400) for n in range(20)]
    table = spark.createDataFrame(rows, "workspace_id long, date_performed date, is_billable boolean, minutes long")
    got = sorted((str(r.workspace_id), r.first_week, r.billable_share) for r in shifts.billability_shifts(table).collect())
    assert got == [("1", day, 0.5), ("2", day, 1.0), ("2", day + dt.timedelta(weeks=10), 0.0), ("None", day, 0.5)]
