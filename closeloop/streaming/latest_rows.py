"""Latest-landing-wins state kept current from a raw table read as a stream.

Rows of the sync tool may land late, twice, or out of order. For each key
the row with the largest landing time (``_fivetran_synced``) wins; rows equal
in key and landing time are copies. Every micro-batch looks up the stored rows
of its own keys and writes the differences as a table of changes: the row that
no longer counts with sign -1, the one that now does with sign +1. Stored rows
and derived tables are updated from those changes alone, so a batch writes in
proportion to what it changes, not to what is stored (see
:mod:`closeloop.streaming.snapshots`). Spark's checkpoint
records which source files each batch consumed, so a restart neither loses
nor re-reads rows, and a replayed batch rewrites its own version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeloop.sources.schemas import LANDED_AT
from closeloop.streaming.snapshots import Snapshots, stream_source

STATE = "latest"
CHANGES = "changes"
SIGN = "_sign"
VERSION = "_version"

Update = Callable[[Snapshots, int, DataFrame], None]


def newest_per_key(keys: list[str], order: str) -> Callable[[DataFrame], DataFrame]:
    """A merge that keeps the row with the largest ``order`` of each key."""
    def merge(rows: DataFrame) -> DataFrame:
        row = F.struct(*[c for c in rows.columns if c not in keys])
        # A struct is never NULL, so rows without a value of ``order`` can win too.
        picked = rows.groupBy(*keys).agg(F.max_by(row, F.struct(order)).alias("_row"))
        return picked.select(*keys, "_row.*").select(*rows.columns)
    return merge


def changed_rows(batch: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """What a batch changes: per key whose winner is new, that row with sign +1
    and the stored row that it replaces, if any, with sign -1."""
    rows = batch.withColumn("_stored", F.lit(False))
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("_stored", F.lit(True)))
    row = F.struct(*batch.columns)
    # Of copies that landed at one time the stored one wins: nothing changes.
    winner = rows.groupBy(key).agg(
        F.max_by(F.struct("_stored", row.alias("row")), F.struct(LANDED_AT, "_stored")).alias("_new"),
        F.max(F.when(F.col("_stored"), row)).alias("_old"),
    ).where(~F.col("_new._stored"))
    signed = F.array(F.struct(F.lit(1).alias(SIGN), F.col("_new.row").alias("row")),
                     F.struct(F.lit(-1).alias(SIGN), F.col("_old").alias("row")))
    return winner.select(F.explode(signed).alias("_c")).where(F.col("_c.row").isNotNull()).select(
        f"_c.{SIGN}", "_c.row.*")


class LatestRowsSink:
    """foreachBatch sink: write what a batch changes, update the stored rows and
    the derived tables from that, and commit all of it as one version."""

    def __init__(self, snapshots: Snapshots, key: str, update: Update):
        """``update(snapshots, version, changes)`` writes the derived tables."""
        self.snapshots = snapshots
        self.snapshots.merges[STATE] = newest_per_key([key], LANDED_AT)
        self.key = key
        self.update = update

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        snaps = self.snapshots
        # Batches are numbered per stream: with a new checkpoint folder, numbers start
        # again at 0, but the stream has a new id and its rows are merged once more.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
        name = f"{stream}-{batch_id}"
        if snaps.holds(name):
            return  # replay of a batch already applied
        previous = snaps.latest()
        version = 0 if previous is None else previous + 1
        stored = None if previous is None else snaps.read(STATE, previous, keys=batch.select(self.key))
        snaps.write(CHANGES, version, changed_rows(batch, stored, self.key))
        changes = snaps.read(CHANGES, version)
        snaps.write(STATE, version, changes.where(F.col(SIGN) == 1).drop(SIGN))
        self.update(snaps, version, changes)
        snaps.commit(version, name)


def run_latest_rows_stream(
    snapshots: Snapshots,
    source_path: str,
    schema,
    key: str,
    update: Update,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    columns: list[str] | None = None,
) -> Snapshots:
    """Run (or resume) the stream until every file present has been read.

    ``snapshots`` holds the committed state and derived tables; reading them after
    the run gives the tables as of the last committed batch."""
    source = stream_source(snapshots.spark, source_path, schema, max_files_per_trigger)
    if columns is not None:
        source = source.select(*columns)  # the state keeps only what derived tables use
    writer = (
        source.writeStream.foreachBatch(LatestRowsSink(snapshots, key, update))
        .option("checkpointLocation", checkpoint_location)
        .queryName(f"latest_rows_{key}_{abs(hash(snapshots.root)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return snapshots
