"""The named metrics stored for every combination of common dimensions.

The stored rows hold sums and counts, which can be added up, and not finished
averages. A question is answered from the smallest stored grouping that has all the
dimensions it groups or filters by, so no dashboard reads the fact.
"""

from __future__ import annotations

import uuid
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeloop.plans.semantic import METRIC_NAMES
from closeloop.session import checkpoint_dir

DIMENSIONS = ("fiscal_year", "opportunity_type", "industry", "deal_delivery_status")
_SUMMED = ("deal_amount", "project_revenue", "project_cost", "margin_pct", "project_total_hours",
           "project_team_size", "days_close_to_kickoff")
_FLAGS = {"deals": "true", "won": "is_won", "closed": "is_closed", "closed_won": "is_closed AND is_won"}


def _grouping(dimensions) -> str:
    """The stored name of a set of dimensions: its members in fixed order."""
    if unknown := set(dimensions) - set(DIMENSIONS):
        raise ValueError(f"not in the cube: {sorted(unknown)}")
    return ",".join(d for d in DIMENSIONS if d in dimensions)


def build_cube(fact: DataFrame) -> DataFrame:
    """Sums and counts per set of dimensions and combination of their values; none for
    an empty fact. NULL is a value. The fact is added up at the finest grouping first,
    so only those few rows are repeated for the 16 sets."""
    measures = [part for c in _SUMMED for part in (F.sum(c).alias(f"{c}_sum"), F.count(c).alias(f"{c}_count"))]
    flags = [F.count_if(F.expr(condition)).alias(name) for name, condition in _FLAGS.items()]
    finest = fact.groupBy(*DIMENSIONS).agg(*measures, *flags)
    sets = F.array(*[
        F.struct(F.lit(_grouping(kept)).alias("grouped_by"),
                 *[(F.col(d) if d in kept else F.lit(None).cast(fact.schema[d].dataType)).alias(d) for d in DIMENSIONS])
        for n in range(len(DIMENSIONS) + 1) for kept in combinations(DIMENSIONS, n)])
    parts = [c for c in finest.columns if c not in DIMENSIONS]
    return (finest.select(F.explode(sets).alias("_set"), *parts).select("_set.*", *parts)
            .groupBy("grouped_by", *DIMENSIONS).agg(*[F.sum(c).alias(c) for c in parts]))


def _metrics() -> list[Column]:
    """The named metrics as aggregates over stored rows."""
    def total(c: str) -> Column:
        return F.sum(f"{c}_sum").cast("double")

    def mean(c: str) -> Column:
        return F.try_divide(total(c), F.sum(f"{c}_count"))

    found = {
        "total_deal_value": total("deal_amount"),
        "total_project_revenue": total("project_revenue"),
        "total_project_cost": total("project_cost"),
        "total_gross_margin": (F.sum("project_revenue_sum") - F.sum("project_cost_sum")).cast("double"),
        "avg_margin_pct": mean("margin_pct"),
        "deal_count": F.sum("deals"),
        "won_deal_count": F.sum("won"),
        "win_rate_pct": F.try_divide(100.0 * F.sum("closed_won"), F.sum("closed")),
        "avg_deal_size": mean("deal_amount"),
        "total_hours_delivered": total("project_total_hours"),
        "avg_team_size": mean("project_team_size"),
        "avg_days_to_kickoff": mean("days_close_to_kickoff"),
    }
    return [found[name].alias(name) for name in METRIC_NAMES]


def all_groupings(cube: DataFrame) -> DataFrame:
    """The metrics of every stored row."""
    return cube.groupBy("grouped_by", *DIMENSIONS).agg(*_metrics())


def answer(cube: DataFrame, dimensions: list[str], where: dict[str, object] | None = None) -> DataFrame:
    """The metrics per combination of ``dimensions``, over the fact rows whose other
    dimensions have the values in ``where`` (None: NULL), from the stored cube alone."""
    where = where or {}
    rows = cube.where(F.col("grouped_by") == _grouping([*dimensions, *where]))
    for dimension, value in where.items():
        rows = rows.where(F.col(dimension).eqNullSafe(F.lit(value)))
    return rows.groupBy(*dimensions).agg(*_metrics())


def store_cube(spark: SparkSession, fact: DataFrame, path: str | None = None) -> DataFrame:
    """Write the cube to a new folder (by default below the session's checkpoint
    folder) and return the stored table."""
    target = path or f"{checkpoint_dir(spark).rstrip('/')}/closeloop-cubes/{uuid.uuid4().hex[:12]}"
    build_cube(fact).write.parquet(target)
    return spark.read.parquet(target)
