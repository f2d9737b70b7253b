"""Scans of the raw landing tables.

A :class:`RawTables` points at one folder holding ``<table>.parquet`` for each
of the ten landing tables (a file or a folder of part files both work). Each
scan applies the declared schema, so Catalyst can push filters and column
pruning straight into the Parquet reader.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeloop.sources.schemas import LANDED_AT, RAW_SCHEMAS


@dataclass(frozen=True)
class RawTables:
    """The ten raw tables under ``root``, optionally cut at a landing time.

    ``landed_until`` keeps only rows whose ``_fivetran_synced`` is at or before
    that instant, one for all tables or one per table; it lets a build see the
    tables as they were at a cut-off.
    """

    spark: SparkSession
    root: str
    landed_until: dt.datetime | dict[str, dt.datetime | None] | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(f"unknown raw table {name!r}")
        df = self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))
        until = self.landed_until.get(name) if isinstance(self.landed_until, dict) else self.landed_until
        if until is not None:
            df = df.where(F.col(LANDED_AT) <= F.lit(until))
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def until(self, cutoff: dt.datetime | dict[str, dt.datetime | None] | None) -> "RawTables":
        return RawTables(self.spark, self.root, cutoff)


def live(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose soft-delete flag is false; a NULL flag drops the row too."""
    return df.where(F.col(flag) == F.lit(False))


def not_deleted(flag: str) -> Column:
    return F.col(flag) == F.lit(False)
