"""The catalog views of the staging and rollup layers hold what the DataFrames hold."""

import tempfile

import pytest

from closeloop.plans.layer_views import ROLLUPS, STAGING, create_layer_views
from closeloop.plans.star import Star
from oracle import diff


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    create_layer_views(spark, odd_dir, tempfile.mkdtemp(prefix="closeloop-test-catalog-"))
    return Star.at(spark, odd_dir)


@pytest.mark.parametrize("view", [*(f"stg.{name}" for name in STAGING), *(f"int.{name}" for name in ROLLUPS)])
def test_view_equals_frame(spark, star, view):
    found, expected = spark.table(view), getattr(star, view.partition(".")[2])
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in expected.schema]
    rows = expected.collect()
    assert rows
    differences = diff(found.collect(), rows)
    assert not differences, "\n".join(differences)
