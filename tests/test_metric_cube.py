"""Answers from the stored cube equal the same questions asked of the fact."""

import pytest

from closeloop.plans import metric_cube
from closeloop.plans.semantic import METRIC_NAMES, SemanticModel
from closeloop.plans.star import Star
from oracle import diff


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return SemanticModel(Star.at(spark, odd_dir))


@pytest.fixture(scope="module")
def cube(spark, model):
    return metric_cube.store_cube(spark, model.star.fact_deal_delivery).cache()


@pytest.mark.parametrize("dimensions", [[], ["opportunity_type"], ["deal_delivery_status", "fiscal_year"]])
def test_groupings_equal_the_semantic_model(model, cube, dimensions):
    expected = model.query([f"fact_deal_delivery.{d}" for d in dimensions], list(METRIC_NAMES)).collect()
    assert expected and not diff(metric_cube.answer(cube, dimensions).collect(), expected)


def test_filters_use_a_finer_grouping(model, cube):
    expected = model.query(["fact_deal_delivery.fiscal_year"], list(METRIC_NAMES), ["renewals"]).collect()
    got = metric_cube.answer(cube, ["fiscal_year"], {"opportunity_type": "Renewal"}).collect()
    assert expected and not diff(got, expected)
    nobody = metric_cube.answer(cube, [], {"industry": None}).collect()[0].deal_count
    assert (nobody or 0) == model.star.fact_deal_delivery.where("industry IS NULL").count()


def test_unknown_dimensions_are_refused(cube):
    with pytest.raises(ValueError):
        metric_cube.answer(cube, ["stage_name"])
