"""Committed table versions for streaming sinks.

A streaming micro-batch may be replayed after a failure (Spark re-runs the
last uncommitted batch with the same ``batch_id``). To make the sinks exact,
each batch writes complete new versions of its tables under
``<root>/<table>/v=<version>`` and only then writes a commit marker
``<root>/_commits/<version>``, whose name may also carry the batch it holds. Readers use the newest committed version, so
a half-written batch is invisible, and replaying a batch overwrites its own
uncommitted files and commits once. Paths go through the Hadoop file system
API, so the root may be any shared file system the cluster can reach.

A table with a merge function is kept in parts, so that a batch writes only what
it changes. Version v writes one part, which also takes in the newest earlier
parts of up to its own size in batches: after n batches at most log2(n) + 1 parts
are live, and no row has been rewritten more than log2(n) times.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def live_parts(version: int) -> list[int]:
    """The versions whose parts together hold a table as of ``version``, newest first."""
    parts, batches = [], version + 1
    while batches:
        parts.append(batches - 1)
        batches &= batches - 1  # the newest part spans the lowest set bit's number of batches
    return parts


def keep_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose values in the columns of ``keys`` occur there; NULL equals NULL."""
    wanted = keys.select([F.col(c).alias(f"_key_{c}") for c in keys.columns]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys.columns])
    return rows.join(wanted, same, "left_semi")


class Snapshots:
    def __init__(self, spark: SparkSession, root: str,
                 merges: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        """``merges``: for each table kept in parts, how rows of several parts
        become one row per key. Merging merged rows again must change nothing."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.merges = merges or {}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _commits(self):
        return self._Path(f"{self.root}/_commits")

    def committed(self) -> list[int]:
        return sorted(int(name.partition(".")[0]) for name in self._markers())

    def _markers(self) -> list[str]:
        p = self._commits()
        return [s.getPath().getName() for s in self._fs.listStatus(p)] if self._fs.exists(p) else []

    def latest(self) -> int | None:
        c = self.committed()
        return c[-1] if c else None

    def holds(self, batch: str) -> bool:
        """Whether a committed version was made from the batch of that name."""
        return any(name.partition(".")[2] == batch for name in self._markers())

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version}"

    def write(self, table: str, version: int, df: DataFrame) -> None:
        """Write the table's rows or, if it is kept in parts, only the changed ones."""
        if table in self.merges and version:
            kept = live_parts(version)
            taken_in = [self.path(table, v) for v in live_parts(version - 1) if v not in kept]
            if taken_in:
                df = self.merges[table](df.unionByName(self.spark.read.parquet(*taken_in)))
        df.write.mode("overwrite").parquet(self.path(table, version))

    def commit(self, version: int, batch: str = "") -> None:
        self._fs.mkdirs(self._commits())
        name = f"{version}.{batch}" if batch else f"{version}"
        self._fs.create(self._Path(f"{self.root}/_commits/{name}"), True).close()

    def read(self, table: str, version: int | None = None, keys: DataFrame | None = None) -> DataFrame | None:
        """The table as of a version (the newest committed one by default). With
        ``keys``, a table kept in parts is merged for those keys only."""
        v = self.latest() if version is None else version
        if v is None:
            return None
        if table in self.merges:
            rows = self.spark.read.parquet(*[self.path(table, part) for part in live_parts(v)])
            return self.merges[table](rows if keys is None else keep_keys(rows, keys))
        return self.spark.read.parquet(self.path(table, v))


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one raw table: a folder of Parquet files, or a
    single Parquet file (then its folder is watched for that file name)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
