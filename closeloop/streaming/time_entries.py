"""Workspace time totals and daily hours kept current from the time-entry stream.

Each entry id counts once, from its latest landed row, and only while that
row is not deleted; a row landing months after its day still updates that
day (no day is ever closed). Each batch takes the old values of its entries from
the sums per workspace, day and user, adds the new ones, and renews only the
totals of the workspaces and days it touched. Minutes and cents stay integers until the final
exact rounding.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeloop.functions import numeric as N
from closeloop.session import checkpoint_dir
from closeloop.sources.schemas import RAW_SCHEMAS
from closeloop.streaming.latest_rows import SIGN, VERSION, newest_per_key, run_latest_rows_stream
from closeloop.streaming.snapshots import Snapshots

SUMS = "user_day_sums"
TOTALS = "workspace_totals"
DAILY = "workspace_daily_hours"

_GRAIN = ["workspace_id", "date_performed", "user_id"]
_MEASURES = {
    "minutes": "time_in_minutes",
    "billable": "CASE WHEN billable THEN time_in_minutes ELSE 0 END",
    "non_billable": "CASE WHEN NOT billable THEN time_in_minutes ELSE 0 END",
    "revenue": "CAST(time_in_minutes AS DECIMAL(20,0)) * CAST(rate_in_cents AS DECIMAL(17,0))",
}


def signed_sums(changes: DataFrame) -> DataFrame:
    """What changed entries add to and take from each workspace, day and user.
    Besides each sum stands how many values it has, so that a sum whose last
    value is taken away is NULL again."""
    sign = F.col(SIGN)
    parts = [F.sum(sign).cast("bigint").alias("entries")]
    for name, expression in _MEASURES.items():
        value = F.expr(expression)
        kind = "decimal(38,0)" if name == "revenue" else "bigint"
        parts += [F.sum(sign * F.coalesce(value, F.lit(0))).cast(kind).alias(name),
                  F.sum(sign * value.isNotNull().cast("int")).cast("bigint").alias(f"{name}_values")]
    return changes.where(F.col("_fivetran_deleted") == F.lit(False)).groupBy(*_GRAIN).agg(*parts)


def add_sums(rows: DataFrame) -> DataFrame:
    sums = [c for c in rows.columns if c not in _GRAIN]
    return rows.groupBy(*_GRAIN).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in sums])


def _total(name: str):
    return F.when(F.sum(f"{name}_values") > 0, F.sum(name))


def workspace_totals(sums: DataFrame) -> DataFrame:
    """Totals per workspace; one without entries left has a row with 0 entries."""
    day = F.when(F.col("entries") > 0, F.col("date_performed"))
    agg = sums.groupBy("workspace_id").agg(
        F.sum("entries").alias("entries"),
        _total("minutes").alias("total_minutes"),
        _total("billable").alias("billable_minutes"),
        _total("non_billable").alias("non_billable_minutes"),
        _total("revenue").alias("_rev"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )
    return agg.select(
        "workspace_id", "entries", "total_minutes", "billable_minutes", "non_billable_minutes",
        N.ratio("_rev", F.lit(6000), 2).alias("total_revenue"),
        "first_date", "last_date",
    )


def workspace_daily_hours(sums: DataFrame) -> DataFrame:
    """Hours per workspace and day; a day without entries left has a row with 0 entries."""
    agg = sums.groupBy("workspace_id", "date_performed").agg(
        F.sum("entries").alias("entries"),
        _total("minutes").alias("_m"),
        _total("billable").alias("_bm"),
        F.count(F.when(F.col("entries") > 0, F.col("user_id"))).alias("contributors"),
    )
    return agg.select(
        "workspace_id", "date_performed", "entries",
        N.ratio("_m", F.lit(60), 2).alias("hours"),
        N.ratio("_bm", F.lit(60), 2).alias("billable_hours"),
        "contributors",
    )


_DERIVED = {TOTALS: (["workspace_id"], workspace_totals),
            DAILY: (["workspace_id", "date_performed"], workspace_daily_hours)}


class TimeSnapshots(Snapshots):
    """The committed sums and both derived tables, without groups that lost all entries."""

    def __init__(self, spark: SparkSession, root: str):
        newest = {table: newest_per_key(keys, VERSION) for table, (keys, _) in _DERIVED.items()}
        super().__init__(spark, root, {SUMS: add_sums} | newest)

    def read(self, table: str, version: int | None = None, keys: DataFrame | None = None) -> DataFrame | None:
        rows = super().read(table, version, keys)
        if rows is None or table not in _DERIVED:
            return rows
        return rows.where(F.col("entries") > 0).drop(VERSION)


def update_totals(snapshots: Snapshots, version: int, changes: DataFrame) -> None:
    """Add the changes to the sums, then renew the touched workspaces and days."""
    snapshots.write(SUMS, version, signed_sums(changes))
    for table, (keys, build) in _DERIVED.items():
        touched = changes.select(*keys) if version else None  # the first batch touches all
        sums = snapshots.read(SUMS, version, keys=touched)
        snapshots.write(table, version, build(sums).withColumn(VERSION, F.lit(version)))


_ENTRY_COLUMNS = [
    "id", "workspace_id", "user_id", "date_performed", "time_in_minutes", "billable",
    "rate_in_cents", "_fivetran_deleted", "_fivetran_synced",
]


def run_time_entry_stream(spark: SparkSession, source_path: str, state_root: str,
                          checkpoint_location: str, max_files_per_trigger: int | None = None):
    """Consume every time-entry file present and commit both outputs."""
    return run_latest_rows_stream(
        TimeSnapshots(spark, state_root), source_path, RAW_SCHEMAS["psa_time_entry"], "id", update_totals,
        checkpoint_location, max_files_per_trigger, columns=_ENTRY_COLUMNS,
    )


def _run_fresh(spark: SparkSession, root: str, table: str):
    base = f"{checkpoint_dir(spark).rstrip('/')}/closeloop-streams/{table}-{uuid.uuid4().hex[:12]}"
    return run_time_entry_stream(
        spark, f"{root.rstrip('/')}/psa_time_entry.parquet", f"{base}/state", f"{base}/checkpoint"
    )


def time_entry_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run the time-entry stream to the end of the landed files and return
    the committed per-workspace totals."""
    return _run_fresh(spark, root, "time_totals").read(TOTALS)


def workspace_daily_hours_stream(spark: SparkSession, root: str) -> DataFrame:
    return _run_fresh(spark, root, "daily_hours").read(DAILY)
