"""A hot key: one workspace holding a third of all live time entries (and
one deal holding a third of all lines). Results still equal the reference
SQL, and every shuffle of the big tables is preceded by a map-side partial
aggregation, so no task receives the hot key's raw rows."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from closeloop import jobs
from closeloop.plans.reference_sql import REFERENCE_SQL
from closeloop.sources.schemas import RAW_TABLES
from oracle import diff, duck


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir):
    out = tempfile.mkdtemp(prefix="closeloop-test-skew-")
    for t in RAW_TABLES:
        df = spark.read.parquet(f"{small_dir}/{t}.parquet")
        if t == "psa_time_entry":
            hot = df.agg(F.min("workspace_id")).first()[0]
            df = df.withColumn("workspace_id", F.when(F.col("id") % 3 == 0, F.lit(hot))
                               .otherwise(F.col("workspace_id")))
        if t == "crm_opportunity_line_item":
            hot = df.agg(F.min("opportunity_id")).first()[0]
            df = df.withColumn("opportunity_id", F.when(F.crc32(F.col("id")) % 3 == 0, F.lit(hot))
                               .otherwise(F.col("opportunity_id")))
        df.repartition(4).write.parquet(f"{out}/{t}.parquet")
    return out


@pytest.mark.parametrize("name", ["workspace_time_totals", "workspace_top_contributor", "user_utilization",
                                  "line_item_totals", "primary_product", "dim_project"])
def test_hot_key_results_match_reference_sql(spark, skewed_dir, name):
    expected = duck(skewed_dir).sql(REFERENCE_SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, skewed_dir).collect()
    assert not diff(got, expected), "\n".join(diff(got, expected))
    assert len(got) > 0


@pytest.mark.parametrize("name", ["workspace_time_totals", "line_item_totals"])
def test_hot_key_is_pre_aggregated_before_each_shuffle(spark, skewed_dir, name):
    # The executed plan: shuffles are only inserted when it is prepared.
    plan = getattr(jobs, name)(spark, skewed_dir)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert shuffles
    for i in shuffles:
        # A partial aggregate, or the map-side de-duplication of a distinct
        # count (keyed by the hot key and the distinct value together).
        below = lines[i + 1]
        assert "Aggregate(" in below, f"shuffle without a map-side aggregate below it:\n{lines[i]}\n{below}"


def test_skewed_tables_really_have_a_hot_key(spark, skewed_dir):
    te = spark.read.parquet(os.path.join(skewed_dir, "psa_time_entry.parquet"))
    top = te.groupBy("workspace_id").count().orderBy(F.desc("count")).first()["count"]
    assert top * 4 > te.count()
