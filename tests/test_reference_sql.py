"""Every deterministic job equals its DuckDB reference SQL, on the tables
with dirty rows (NULL flags, repeated deliveries, duplicate keys) and on the
mid-size tables. Each comparison also requires a non-empty result where the
data has rows, since an empty match proves nothing."""

import pytest

from closeloop import jobs
from closeloop.plans.reference_sql import REFERENCE_SQL
from oracle import diff, duck

# Jobs whose results depend on a stream or a stored build run in their own tests.
SEPARATE = {"time_entry_stream_totals", "workspace_daily_hours_stream", "deal_stream_upsert",
            "star_refresh", "star_incremental_refresh"}
NAMES = sorted(n for n in REFERENCE_SQL if n not in SEPARATE)
# Reports whose thresholds leave nothing on the smallest inputs are still
# checked, but may be empty there.
MAY_BE_EMPTY = set()


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    expected = odd_con.sql(REFERENCE_SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, odd_dir).collect()
    assert not diff(got, expected), "\n".join(diff(got, expected))
    if name not in MAY_BE_EMPTY:
        assert len(got) > 0


@pytest.mark.parametrize("name", ["fact_deal_delivery", "dim_project", "handoff_efficiency",
                                  "customer_value", "full_cycle_reps", "metrics_by_named_filter"])
def test_job_matches_reference_sql_mid_size(spark, mid_dir, name):
    expected = duck(mid_dir).sql(REFERENCE_SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, mid_dir).collect()
    assert not diff(got, expected), "\n".join(diff(got, expected))
    assert len(got) > 0
