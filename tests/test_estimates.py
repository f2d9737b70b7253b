"""Sketch estimates stay within their stated error against exact answers."""

from pyspark.sql import functions as F

from closeloop import jobs
from closeloop.plans import estimates


def test_unique_contributors_within_error(spark, mid_dir):
    approx = jobs.approx_unique_contributors(spark, mid_dir)
    te = jobs.stg_time_entry(spark, mid_dir)
    exact = te.groupBy("workspace_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"))
    rows = approx.join(exact, "workspace_id").collect()
    assert len(rows) == exact.count() > 0
    for r in rows:
        assert r["exact_entries"] == r["n"]
        tol = 1 if r["u"] <= 100 else max(1, 0.15 * r["u"])
        assert abs(r["approx_contributors"] - r["u"]) <= tol


def test_deal_size_quantiles_rank_error(spark, mid_dir):
    q = {r["opportunity_type"]: r for r in jobs.approx_deal_size_quantiles(spark, mid_dir).collect()}
    deals = jobs.stg_opportunity(spark, mid_dir).where(F.col("amount").isNotNull())
    amounts = {}
    for r in deals.select("opportunity_type", "amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    assert set(q) == set(amounts)
    for t, values in amounts.items():
        n = len(values)
        assert q[t]["deals"] == n
        for col, p in (("p50_amount", 0.5), ("p90_amount", 0.9)):
            est = q[t][col]
            below = sum(v < est for v in values)
            at_most = sum(v <= est for v in values)
            slack = max(1, 0.01 * n)
            # The estimate's rank range (ties share a value) must reach p*n.
            assert below - slack <= p * n <= at_most + slack


def test_teams_of_a_hundred_are_counted_almost_exactly(spark):
    entries = spark.range(200_000).selectExpr("id div 100 AS workspace_id", "id * 7919 AS user_id")
    found = estimates.approx_unique_contributors(entries)
    assert found.where("abs(approx_contributors - 100) > 1").count() == 0
