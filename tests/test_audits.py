"""The key audit counts ids, copies and flags exactly, and shuffles no whole rows."""

import datetime as dt
import re

from closeloop.plans.audits import source_key_audit
from closeloop.sources.raw import RawTables
from closeloop.sources.schemas import RAW_SCHEMAS


def _audit(spark, folder, rows):
    """The audit of ``psa_user`` with made-up rows."""
    spark.createDataFrame(rows, RAW_SCHEMAS["psa_user"]).write.parquet(f"{folder}/psa_user.parquet")
    return source_key_audit(RawTables(spark, str(folder)), ("psa_user",))


def test_copies_are_equal_in_every_column(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    rows = [
        (1, "Ada", "a@x.test", None, 5, False, at), (1, "Ada", "a@x.test", None, 5, False, at),
        (1, "Ada", None, "a@x.test", 5, False, at),  # the same values, one in another column
        (1, "Ada", "a@x.test", None, 5, None, at),
        (2, "Bo", None, None, None, True, at),
        (None, "Cy", None, None, 7, True, at), (None, "Cy", None, None, 7, True, at), (None, "Di", None, None, 7, False, at),
    ]
    (got,) = _audit(spark, tmp_path, rows).collect()
    assert got.asDict() == {"table_name": "psa_user", "row_count": 8, "distinct_ids": 2, "null_ids": 3, "repeated_id_rows": 3,
                            "exact_copy_rows": 2, "deleted_rows": 3, "null_flag_rows": 1}


def test_an_empty_table_counts_nothing(spark, tmp_path):
    (got,) = _audit(spark, tmp_path, []).collect()
    assert tuple(got) == ("psa_user", 0, 0, 0, 0, 0, 0, 0)


def test_no_wide_column_is_shuffled(spark, tmp_path):
    audit = _audit(spark, tmp_path, [(1, "Ada", "a@x.test", "Lead", 5, False, dt.datetime(2024, 1, 1))])
    plan = audit._jdf.queryExecution().executedPlan().toString()
    above_scan = plan[: plan.rindex("Project")]
    assert "Exchange" in above_scan and not re.search("full_name|email_address|headline", above_scan)
