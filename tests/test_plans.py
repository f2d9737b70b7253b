"""Jobs read time entries only if their result depends on them, and then once."""

import pytest

from closeloop import jobs


def scans(df, column):
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(column in leaves.apply(i).toString() for i in range(leaves.size()))


@pytest.mark.parametrize("name", ["rep_sales_performance", "product_sales_performance", "deal_delivery_status", "deal_delivery_timing",
                                  "semantic_rows", "semantic_synonyms", "relationship_integrity", "mart_grain_check"])
def test_no_time_entries(spark, small_dir, name):
    assert scans(getattr(jobs, name)(spark, small_dir), "date_performed") == 0


@pytest.mark.parametrize("name", ["fact_deal_delivery", "dim_project"])
def test_time_entries_once(spark, small_dir, name):
    assert scans(getattr(jobs, name)(spark, small_dir), "date_performed") == 1
