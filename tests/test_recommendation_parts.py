"""Tests that recommendation scoring shuffles votes only once, even for high-volume customers."""

import random

import pytest

from tests.builders import get_physical_plan
from tests.comparison import assert_rows, collect_rows
from tillhouse.ml import recommendations
from tillhouse.ml.recommendations import Recommender
from tillhouse.session import create_local_df


@pytest.fixture
def bought(spark):
    rng = random.Random(5)
    rows = [
        (n, min(n, 40), product)
        for n in range(43)
        for product in rng.sample(range(14), 4)
    ]
    return create_local_df(
        spark, rows, "order_id bigint, customer_id bigint, product_id bigint"
    )


def test_partitioned_scoring_aggregates_once_and_preserves_results(
    bought, settings, monkeypatch
):
    expected = collect_rows(Recommender(bought).recommend())
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_PART", 4, raising=False)
    recommendations_df = Recommender(bought).recommend()
    assert get_physical_plan(recommendations_df).count("partial_count(owned") == 1
    assert_rows(recommendations_df, expected)
