"""Win scoring: out-of-time AUC on the largest tables, and valid scores."""

import os

import pytest
from pyspark.sql import functions as F

from closeloop.plans import scoring
from closeloop.plans.star import Star


def test_scores_open_deals_between_zero_and_one(spark, mid_dir):
    star = Star.at(spark, mid_dir)
    scores, meta = scoring.train_and_score(star)
    rows = scores.collect()
    open_deals = star.stg_opportunity.where("is_closed = false").count()
    assert len(rows) == open_deals > 0
    assert all(0.0 <= r["win_score"] <= 1.0 for r in rows)
    assert len({r["opportunity_id"] for r in rows}) == len(rows)
    assert scoring.load_model(meta["model_path"]) is not None


def test_holdout_auc_on_largest_tables(spark):
    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    if not os.path.isdir(big):
        pytest.skip("largest tables not present")
    star = Star.at(spark, big)
    features = scoring.deal_features(star.stg_opportunity, star.stg_account)
    auc, n = scoring.holdout_auc(features)
    assert n >= 1000
    assert auc >= 0.68


def _few_deals(spark, mid_dir, closed, revenue):
    """A star over the first deals of the tables, with closed deals or a feature taken away."""
    star = Star.at(spark, mid_dir)
    deals = star.stg_opportunity.orderBy("opportunity_id").limit(400)

    class Few:
        stg_opportunity = deals if closed else deals.where("is_closed = false")
        stg_account = star.stg_account if revenue else star.stg_account.withColumn("annual_revenue", F.lit(None).cast("decimal(18,2)"))

    Few.spark = spark
    return Few


def test_without_closed_deals_all_score_alike(spark, mid_dir):
    star = _few_deals(spark, mid_dir, closed=False, revenue=True)
    rows = scoring.train_and_score(star)[0].collect()
    assert len(rows) == star.stg_opportunity.count() > 0 and {r["win_score"] for r in rows} == {0.5}


def test_a_feature_without_values_is_left_out(spark, mid_dir):
    star = _few_deals(spark, mid_dir, closed=True, revenue=False)
    assert scoring.train_and_score(star)[0].count() == star.stg_opportunity.where("is_closed = false").count() > 0
