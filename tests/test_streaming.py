"""Streams: latest landing per id wins, copies count once, late rows update
old days, and a restart after a stop neither loses nor double counts."""

import datetime as dt
import os
import random
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from closeloop.sources.schemas import RAW_SCHEMAS
from closeloop.streaming import time_entries
from closeloop.streaming.latest_rows import LatestRowsSink
from closeloop.streaming.snapshots import live_parts
from closeloop.plans.reference_sql import TIME_ENTRY_STREAM_TOTALS_SQL, WORKSPACE_DAILY_HOURS_STREAM_SQL
from oracle import diff, duck

SCHEMA = RAW_SCHEMAS["psa_time_entry"]


def _entry(i, ws, day, minutes, synced, deleted=False, billable=True, user=1, rate=10000):
    # Made-up time entries for the test.
    return (i, ws, None, user, day, minutes, billable, True, False, rate, 5000, "USD", "note",
            dt.datetime(2024, 1, 1), deleted, synced)


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    part = [f for f in os.listdir(f"{folder}/_tmp_{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/_tmp_{name}/{part}", f"{folder}/{name}.parquet")
    time.sleep(1.1)  # distinct modification times keep the files in landing order


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_landing_wins_and_restart_is_exact(spark):
    base = tempfile.mkdtemp(prefix="closeloop-test-stream-")
    src = f"{base}/source"
    os.makedirs(src)
    t = [dt.datetime(2024, 3, d) for d in range(1, 8)]
    day1, day2 = dt.date(2024, 2, 1), dt.date(2024, 2, 2)
    _write(spark, [_entry(1, 10, day1, 60, t[1]), _entry(2, 10, day1, 30, t[1]),
                   _entry(2, 10, day1, 30, t[1])], src, "part1")  # entry 2 delivered twice
    state, ck = f"{base}/state", f"{base}/ck"
    snaps = time_entries.run_time_entry_stream(spark, src, state, ck, max_files_per_trigger=1)
    first = _rows(snaps.read(time_entries.TOTALS))
    assert first == [(10, 2, 90, 90, 0, pytest.approx(first[0][5]), day1, day1)]
    # Later files: entry 1 re-landed later (moved to day2, 120 min); an
    # older landing of entry 1 arriving late must not win; entry 2 deleted;
    # entry 3 lands weeks late for an old day.
    _write(spark, [_entry(1, 10, day2, 120, t[4]), _entry(2, 10, day1, 30, t[3], deleted=True)], src, "part2")
    _write(spark, [_entry(1, 10, day1, 999, t[2]), _entry(3, 11, dt.date(2023, 1, 5), 15, t[6],
                                                          billable=False)], src, "part3")
    # Restart on the same checkpoint and state: only the new files are read.
    snaps = time_entries.run_time_entry_stream(spark, src, state, ck, max_files_per_trigger=1)
    totals = {r["workspace_id"]: r for r in snaps.read(time_entries.TOTALS).collect()}
    assert totals[10]["entries"] == 1 and totals[10]["total_minutes"] == 120
    assert totals[10]["first_date"] == day2
    assert totals[11]["non_billable_minutes"] == 15 and totals[11]["billable_minutes"] == 0
    daily = {(r["workspace_id"], r["date_performed"]): r for r in snaps.read(time_entries.DAILY).collect()}
    assert set(daily) == {(10, day2), (11, dt.date(2023, 1, 5))}
    assert float(daily[(10, day2)]["hours"]) == 2.0
    assert len(snaps.committed()) == 3


def test_replayed_batch_is_applied_once(spark):
    base = tempfile.mkdtemp(prefix="closeloop-test-replay-")
    snaps = time_entries.TimeSnapshots(spark, base)
    sink = LatestRowsSink(snaps, "id", time_entries.update_totals)
    batch = spark.createDataFrame([_entry(1, 5, dt.date(2024, 1, 1), 60, dt.datetime(2024, 1, 2))], SCHEMA)
    sink(batch, 0)
    sink(batch, 0)  # the same micro-batch replayed after a failure
    later = spark.createDataFrame([_entry(2, 5, dt.date(2024, 1, 1), 30, dt.datetime(2024, 1, 3))], SCHEMA)
    sink(later, 1)
    (row,) = snaps.read(time_entries.TOTALS).collect()
    assert row["entries"] == 2 and row["total_minutes"] == 90


@pytest.mark.parametrize("job,sql", [
    ("time_entry_stream_totals", TIME_ENTRY_STREAM_TOTALS_SQL),
    ("workspace_daily_hours_stream", WORKSPACE_DAILY_HOURS_STREAM_SQL),
])
def test_stream_result_matches_reference_sql(spark, odd_dir, job, sql):
    got = getattr(time_entries, job)(spark, odd_dir).collect()
    expected = duck(odd_dir).sql(sql).fetchall()
    assert len(got) > 0
    assert not diff(got, expected), "\n".join(diff(got, expected))


def test_deal_upsert_matches_staging(spark, odd_dir):
    from closeloop import jobs

    got = jobs.deal_stream_upsert(spark, odd_dir).collect()
    expected = jobs.stg_opportunity(spark, odd_dir).collect()
    assert len(got) > 0
    assert not diff(got, expected)
    assert pq is not None


def test_new_checkpoint_folder_loses_nothing(spark):
    base = tempfile.mkdtemp(prefix="closeloop-test-checkpoint-")
    src, day = f"{base}/source", dt.date(2024, 2, 1)
    os.makedirs(src)
    _write(spark, [_entry(1, 10, day, 60, dt.datetime(2024, 3, 1))], src, "part1")
    time_entries.run_time_entry_stream(spark, src, f"{base}/state", f"{base}/first", max_files_per_trigger=1)
    _write(spark, [_entry(2, 10, day, 30, dt.datetime(2024, 3, 2))], src, "part2")
    snaps = time_entries.run_time_entry_stream(spark, src, f"{base}/state", f"{base}/second", max_files_per_trigger=1)
    (row,) = snaps.read(time_entries.TOTALS).collect()
    assert (row["entries"], row["total_minutes"]) == (2, 90)


def test_many_batches_equal_one_and_write_only_changes(spark):
    base, pick = tempfile.mkdtemp(prefix="closeloop-test-batches-"), random.Random(3)
    days = [dt.date(2024, 2, 1), dt.date(2024, 2, 2), None]
    rows = [_entry(pick.choice([*range(12), None]), pick.choice([1, 2, None]), pick.choice(days),
                   pick.choice([30, 45, None]), dt.datetime(2024, 3, 1) + dt.timedelta(minutes=n), pick.random() < 0.3,
                   pick.choice([True, False, None]), pick.choice([1, 2, None]), pick.choice([9900, None]))
            for n in range(42)]
    pick.shuffle(rows)  # landings arrive in any order
    whole, parts = (time_entries.TimeSnapshots(spark, f"{base}/{name}") for name in ("whole", "parts"))
    LatestRowsSink(whole, "id", time_entries.update_totals)(spark.createDataFrame(rows, SCHEMA), 0)
    sink = LatestRowsSink(parts, "id", time_entries.update_totals)
    for n in range(7):
        sink(spark.createDataFrame(rows[n * 6 : n * 6 + 6], SCHEMA), n)
    for table in (time_entries.TOTALS, time_entries.DAILY):
        assert not diff(parts.read(table).collect(), whole.read(table).collect())
    sink(spark.createDataFrame(rows[:6], SCHEMA), 7)  # delivered again: nothing changes
    assert parts.read("changes", 7).count() == 0
    assert not diff(parts.read(time_entries.TOTALS).collect(), whole.read(time_entries.TOTALS).collect())


def test_live_parts_cover_each_batch_once():
    assert live_parts(0) == [0] and live_parts(12) == [12, 11, 7] and live_parts(15) == [15]
