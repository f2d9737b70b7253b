"""What changed in delivery: the drivers of each quarter's margin, and the weeks in
which a project's billable share moves to a new level."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_PENALTY = 5.0
BLOCK_WEEKS = 1 << 15  # weeks weighed at once, so that they stay in the processor's cache
EFFECTS = ["margin_before", "margin_after", "volume_effect", "mix_effect", "rate_effect"]


def _cents(value: Fraction) -> Decimal:
    """Rounded to 2 places, halves away from zero, from the exact value."""
    doubled = abs(value) * 200
    cents = (doubled.numerator + doubled.denominator) // (2 * doubled.denominator)
    with localcontext(prec=38, rounding=ROUND_HALF_UP):
        return Decimal(cents if value >= 0 else -cents).scaleb(-2)


def margin_effects(m0: Decimal, m1: Decimal, h0: int, h1: int, all_m0: Decimal, all_h0: int, all_h1: int) -> list[Decimal]:
    """The values of ``EFFECTS`` for one customer, from margins and minutes of the
    customer and of all customers in two periods.

    Volume: the old margin grown with all hours. Mix: what the customer's hours
    gained on that growth, at the old margin per hour (that of all customers for one
    without old hours). Rate: the rest, so that the effects add up to the change."""
    before, after = Fraction(m0), Fraction(m1)
    rate = before / h0 if h0 else Fraction(all_m0) / all_h0
    volume = before * (all_h1 - all_h0) / all_h0
    mix = h1 * rate - before * all_h1 / all_h0
    first = [_cents(x) for x in (before, after, volume, mix)]
    return [*first, first[1] - first[0] - first[2] - first[3]]


def _effects_of_rows(batches):
    for rows in batches:
        values = [margin_effects(*r) for r in rows[["m0", "m1", "h0", "h1", "all_m0", "all_h0", "all_h1"]].itertuples(index=False)]
        effects = pd.DataFrame(values, columns=EFFECTS, dtype=object)
        yield pd.concat([rows[["quarter", "account_id"]].reset_index(drop=True), effects], axis=1)


def margin_change_drivers(time_entry: DataFrame, workspace: DataFrame, opportunity: DataFrame) -> DataFrame:
    """Each quarter's change in delivery margin by customer, as three effects.

    One row per quarter and customer with time logged in it or in the quarter before;
    work without a known deal is one customer, NULL. Quarters that follow one without
    logged minutes are left out. Entries are summed by project before any join, and
    only sums per quarter and customer reach Python, whose fractions keep products of
    money and minutes exact at any size."""
    margin = F.coalesce("revenue_dollars", F.lit(0)) - F.coalesce("cost_dollars", F.lit(0))
    by_project = (time_entry.where(F.col("date_performed").isNotNull())
                  .groupBy("workspace_id", F.trunc("date_performed", "quarter").alias("quarter"))
                  .agg(F.sum(margin.cast("decimal(28,8)")).alias("m"), F.coalesce(F.sum("time_in_minutes"), F.lit(0)).alias("h")))
    links = workspace.groupBy("workspace_id").agg(F.min("linked_opportunity_id").alias("opportunity_id"))
    accounts = opportunity.groupBy("opportunity_id").agg(F.min("account_id").alias("account_id"))
    totals = (by_project.join(links, "workspace_id", "left").join(accounts, "opportunity_id", "left")
              .groupBy("quarter", "account_id").agg(F.sum("m").alias("m"), F.sum("h").alias("h")))
    # Each total counts as the new value of its quarter and as the old one of the next.
    sides = F.array(F.struct(F.col("quarter").alias("q"), F.lit(1).alias("new")),
                    F.struct(F.add_months("quarter", 3).alias("q"), F.lit(0).alias("new")))
    both = totals.select("account_id", "m", "h", F.explode(sides).alias("s")).select("account_id", "m", "h", "s.*")

    def side(column: str, new: int):
        kind = "decimal(38,8)" if column == "m" else "bigint"
        return F.coalesce(F.sum(F.when(F.col("new") == new, F.col(column))), F.lit(0)).cast(kind)

    customers = both.groupBy(F.col("q").alias("quarter"), "account_id").agg(
        side("m", 0).alias("m0"), side("m", 1).alias("m1"), side("h", 0).alias("h0"), side("h", 1).alias("h1"))
    everyone = both.groupBy(F.col("q").alias("quarter")).agg(
        side("m", 0).alias("all_m0"), side("h", 0).alias("all_h0"), side("h", 1).alias("all_h1"), F.max("new").alias("logged"))
    everyone = everyone.where("all_h0 <> 0 AND logged = 1").drop("logged")
    schema = "quarter date, account_id string, " + ", ".join(f"{e} decimal(38,2)" for e in EFFECTS)
    return customers.join(everyone, "quarter").mapInPandas(_effects_of_rows, schema)


def run_starts(hours: np.ndarray, billable: np.ndarray, projects: np.ndarray, penalty: float = RUN_PENALTY) -> np.ndarray:
    """The weeks that start a run in the cheapest cut of each project's weeks.

    The projects' weeks stand end to end; ``projects`` has each one's first position.
    A run costs the penalty plus its weeks' squared distances from the run's billable
    share, weighted by hours. The best cut of the first n weeks extends the best cut of
    fewer by one run, so all cuts are weighed in n squared steps. Each step is taken for
    many projects of similar length at once."""
    lengths = np.diff(projects, append=len(hours))
    # Distances don't change when all shares move; around the mean, rounding errors stay small.
    means = np.add.reduceat(billable, projects) / np.add.reduceat(hours, projects)
    starts = np.zeros(len(hours), bool)
    longest_first = np.argsort(-lengths, kind="stable")
    while len(longest_first):
        n = lengths[longest_first[0]]
        some, longest_first = np.split(longest_first, [max(1, BLOCK_WEEKS // n)])
        # Shorter projects repeat their last week; cuts after their end are not looked at.
        at = projects[some] + np.minimum(np.arange(n)[:, None], lengths[some] - 1)
        h = hours[at]
        share = billable[at] / h - means[some]
        w, wx, wxx = (np.concatenate((np.zeros((1, len(some))), np.cumsum(v, axis=0))) for v in (h, h * share, h * share**2))
        best, cut = np.zeros((n + 1, len(some))), np.zeros((n + 1, len(some)), int)
        for end in range(1, n + 1):
            spread = wxx[end] - wxx[:end] - (wx[end] - wx[:end]) ** 2 / (w[end] - w[:end])
            costs = best[:end] + penalty + np.maximum(spread, 0)
            cut[end], best[end] = costs.argmin(axis=0), costs.min(axis=0)
        left, end = np.arange(len(some)), lengths[some]
        while len(left):
            end = cut[end, left]
            starts[projects[some[left]] + end] = True
            left, end = left[end > 0], end[end > 0]
    return np.flatnonzero(starts)


def level_runs(hours: np.ndarray, billable: np.ndarray, penalty: float = RUN_PENALTY) -> list[tuple[int, int]]:
    """The cheapest cut of one project's weeks into runs, as first and last positions."""
    first = run_starts(hours, billable, np.array([0]), penalty).tolist()
    return [(a, b - 1) for a, b in zip(first, [*first[1:], len(hours)])]


def billability_shifts(time_entry: DataFrame, penalty: float = RUN_PENALTY) -> DataFrame:
    """Per project, the runs of weeks between shifts of its billable share.

    Entries are summed by week first, so a project reaches its task as one item per
    calendar week, however many entries it has. Entries without a date belong to no week."""
    minutes = F.col("minutes")
    weeks = (time_entry.where(F.col("date_performed").isNotNull())
             .groupBy("workspace_id", F.date_trunc("week", "date_performed").cast("date").alias("week"))
             .agg(F.sum(minutes).alias("minutes"), F.coalesce(F.sum(F.when(F.col("is_billable"), minutes)), F.lit(0)).alias("billable"))
             .where("minutes > 0"))
    projects = weeks.groupBy("workspace_id").agg(F.sort_array(F.collect_list(F.struct("week", "minutes", "billable"))).alias("weeks"))

    def runs(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch.column("weeks")
            week, total, billed = lists.flatten().flatten()
            total, billed = total.to_numpy(), billed.to_numpy()
            lengths = lists.value_lengths().to_numpy()
            projects = np.cumsum(lengths) - lengths
            first = run_starts(total / 60, billed / 60, projects, penalty)
            minutes, billable = np.add.reduceat(total, first), np.add.reduceat(billed, first)
            yield pa.RecordBatch.from_arrays([
                batch.column("workspace_id").take(pa.array(np.searchsorted(projects, first, side="right") - 1)),
                week.take(pa.array(first)), week.take(pa.array(np.append(first[1:], len(total)) - 1)),
                pa.array(minutes / 60), pa.array(billable / minutes)],
                ["workspace_id", "first_week", "last_week", "hours", "billable_share"])

    return projects.mapInArrow(
        runs, "workspace_id bigint, first_week date, last_week date, hours double, billable_share double")
