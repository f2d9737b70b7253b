"""The staged deal table kept current from the CRM deal stream (upserts).

Each arriving deal row replaces the stored row of the same id when it landed
later; the staged table is the latest row per id staged exactly as the batch
staging does (live, record type named 'Booking'), so a deal whose latest row
is deleted or no longer a booking drops out. A batch writes only the deals it
changes; one that drops out is stored as a row without a record type.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeloop.plans.staging import stg_opportunity
from closeloop.session import checkpoint_dir
from closeloop.sources.raw import RawTables
from closeloop.sources.schemas import RAW_SCHEMAS
from closeloop.streaming.latest_rows import SIGN, VERSION, newest_per_key, run_latest_rows_stream
from closeloop.streaming.snapshots import Snapshots

STAGED = "stg_opportunity"


def staged_deals(snapshots: Snapshots) -> DataFrame:
    """The staged deals as of the last committed batch."""
    return snapshots.read(STAGED).where(F.col("record_type_name").isNotNull()).drop(VERSION)


def run_deal_stream(spark: SparkSession, source_path: str, record_types: DataFrame, state_root: str,
                    checkpoint_location: str, max_files_per_trigger: int | None = None):
    """Consume every deal file present; the record types are a static table."""
    def update(snaps: Snapshots, version: int, changes: DataFrame) -> None:
        latest = changes.where(F.col(SIGN) == 1).drop(SIGN)
        staged = stg_opportunity(latest, record_types).withColumnRenamed("opportunity_id", "_staged_id")
        ids = latest.select(F.col("id").alias("opportunity_id"))
        rows = ids.join(staged, F.col("opportunity_id").eqNullSafe(F.col("_staged_id")), "left").drop("_staged_id")
        snaps.write(STAGED, version, rows.withColumn(VERSION, F.lit(version)))

    snapshots = Snapshots(spark, state_root, {STAGED: newest_per_key(["opportunity_id"], VERSION)})
    return run_latest_rows_stream(snapshots, source_path, RAW_SCHEMAS["crm_opportunity"], "id", update,
                                  checkpoint_location, max_files_per_trigger)


def deal_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    base = f"{checkpoint_dir(spark).rstrip('/')}/closeloop-streams/deals-{uuid.uuid4().hex[:12]}"
    snaps = run_deal_stream(spark, raw.path("crm_opportunity"), raw.table("crm_record_type"),
                            f"{base}/state", f"{base}/checkpoint")
    return staged_deals(snaps)
