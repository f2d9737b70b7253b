"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from closeloop.session import checkpoint_dir


def stored(table: DataFrame) -> DataFrame:
    """The table, written once and read back, so that neither later steps nor lost
    executors compute it again. The files stay in the checkpoint folder."""
    path = f"{checkpoint_dir(table.sparkSession)}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
