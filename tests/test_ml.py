"""Tests that the ML models beat their baselines on holdout data without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice
from itertools import product as spellings
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import make_source_df
from tests.comparison import assert_rows, collect_rows, run_sql
from tillhouse.analytics.queries import customer_value
from tillhouse.ml import forecast, imputation, queries
from tillhouse.ml.cancellation import (
    CancellationModel,
    build_order_features,
    evaluate_risk_scores,
)
from tillhouse.ml.clusters import FEATURES, Segmentation
from tillhouse.ml.recommendations import Recommender, build_purchases
from tillhouse.schema import CATEGORIES
from tillhouse.session import create_local_df
from tillhouse.sources.tables import read_extracts

ACTIVITY_SCHEMA = (
    "customer_id bigint, recency_days int, nb_orders bigint, revenue double"
)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def products_by_customer(pairs) -> dict[int, set[int]]:
    purchases = defaultdict(set)
    for customer, product in pairs:
        purchases[customer].add(product)
    return dict(purchases)


def best_sellers(purchases: dict[int, set[int]]) -> dict[int, list[int]]:
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    return {
        key: [item for item in ranking if item not in purchased][:5]
        for key, purchased in purchases.items()
    }


def make_weekly_series(spark, n_days: int, factor_from_day: int | None = None):
    """Build daily revenue with weekly seasonality, one outlier and an optional level shift."""
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(n_days)]
    revenue = [Decimal(100 * (day.weekday() + 1)) for day in days]
    revenue[n_days - 35] *= 50
    for offset in range(factor_from_day or n_days, n_days):
        revenue[offset] *= 3
    return create_local_df(
        spark, zip(days, revenue), "order_date date, revenue decimal(38,2)"
    )


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_clusters_are_compact_on_standardized_features(request, spark, data):
    data_dir = request.getfixturevalue(data)
    clustered = (
        queries.customer_clusters(spark, data_dir).toPandas().set_index("customer_id")
    )
    customers = customer_value(spark, data_dir).toPandas().set_index("customer_id")
    log_features = np.log1p(
        customers.loc[clustered.index, list(FEATURES.values())].clip(lower=0).to_numpy()
    )
    points = clustered[list(FEATURES)].to_numpy()
    assert len(clustered) == len(customers) and set(clustered.cluster) == set(range(5))
    assert points == pytest.approx(
        (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    )

    centroids = clustered.groupby("cluster").mean().to_numpy()
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clustered.cluster).mean() >= 0.9
    assert ((points - centroids[clustered.cluster]) ** 2).sum() <= 0.4 * (
        points**2
    ).sum()


def test_zero_variance_features_are_standardized_to_zero(spark):
    activity_df = create_local_df(
        spark, [(key, 3, 7, -5.0 * key) for key in range(30)], ACTIVITY_SCHEMA
    )
    assigned_df = Segmentation.fit(activity_df).assign(activity_df)
    assert_rows(assigned_df, [(key, 0.0, 0.0, 0.0, 0) for key in range(30)])


def test_cancellation_risk_auc_beats_store_baseline(spark, medium_dir):
    orders = run_sql(
        "SELECT * FROM (SELECT DISTINCT * FROM shop_orders)"
        " QUALIFY count(order_id) OVER (PARTITION BY order_id) = 1 AND order_date IS NOT NULL",
        medium_dir,
    ).to_pandas()
    is_train = orders.order_date < date(2025, 7, 1)
    cancelled = orders[is_train].status.map({"cancelled": 1, "shipped": 0})
    store_rates = cancelled.groupby(orders.store_id.fillna(-1)).mean()

    scored_df = queries.cancellation_risk(spark, medium_dir)
    scores = scored_df.toPandas()
    assert sorted(scores.order_id) == sorted(orders[~is_train].order_id)
    assert scores.risk.between(0, 1).all()
    holdout = scores.dropna().merge(orders, on="order_id")
    baseline_scores = holdout.store_id.fillna(-1).map(store_rates)
    auc = area_under_roc(holdout.label, holdout.risk)
    assert auc > area_under_roc(holdout.label, baseline_scores)
    assert evaluate_risk_scores(scored_df)["estimated_area_under_roc"] == pytest.approx(
        auc, abs=0.001
    )
    assert abs(holdout.risk.mean() - holdout.label.mean()) <= 0.03


def test_risk_score_does_not_depend_on_label(shop):
    features_df = build_order_features(shop)
    model = CancellationModel.fit(features_df)
    flipped_df = features_df.withColumn("label", 1 - F.col("label"))
    assert_rows(
        model.score(flipped_df).drop("label"),
        collect_rows(model.score(features_df).drop("label")),
    )


@pytest.mark.parametrize(
    ("known", "risk"), [("label = 0", 0.0), ("label IS NULL", 0.5)]
)
def test_risk_is_defined_for_single_class_or_unlabeled_training_data(shop, known, risk):
    features_df = build_order_features(shop)
    scored_df = CancellationModel.fit(features_df.where(known)).score(features_df)
    assert [row.risk for row in scored_df.collect()] == pytest.approx(
        [risk] * 5, abs=0.01
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_holdout(spark):
    holdout = forecast.backtest(
        make_weekly_series(spark, 500, factor_from_day=500 - 28)
    ).collect()
    assert len(holdout) == 28
    for row in holdout:
        assert row.forecast == pytest.approx(100 * (row.order_date.weekday() + 1))
        assert row.actual == 300 * (row.order_date.weekday() + 1)


def test_forecast_extends_past_last_observed_date(spark):
    future_dates = [date(2024, 1, 1) + timedelta(offset) for offset in range(70, 77)]
    expected = [(day, 100.0 * (day.weekday() + 1)) for day in future_dates]
    assert_rows(forecast.forecast(make_weekly_series(spark, 70), horizon=7), expected)


def test_backtest_pads_short_history_to_four_weeks(spark):
    series_df = create_local_df(
        spark, [(date(2024, 1, 28), 5.0)], "order_date date, revenue double"
    )
    padding_rows = [(date(2024, 1, day), 0.0, 0.0, 0.0) for day in range(1, 28)]
    assert_rows(
        forecast.backtest(series_df),
        [*padding_rows, (date(2024, 1, 28), 5.0, 0.0, 0.0)],
    )


def test_forecast_beats_mean_baseline(spark, medium_dir):
    errors = forecast.compute_forecast_errors(
        queries.revenue_forecast(spark, medium_dir)
    )
    assert errors["forecast"] <= 0.8 * errors["baseline"]


def test_category_imputation_meets_holdout_accuracy_threshold(spark, medium_dir):
    predictions = queries.category_imputation(spark, medium_dir).collect()
    holdout = [row for row in predictions if row.role == "holdout"]
    assert all(row.predicted_category in CATEGORIES for row in predictions)
    assert all(
        (row.category in CATEGORIES) == (row.role == "holdout") for row in predictions
    )
    assert all(row.product_id % 5 == 0 for row in holdout)
    assert sum(row.predicted_category == row.category for row in holdout) >= 0.7 * len(
        holdout
    )


def test_category_prediction_ignores_case_and_falls_back_to_majority_class(spark):
    examples = [("red ball", "sports"), ("red vase", "home"), ("blue vase", "home")]
    train_df = make_source_df(
        spark, "products", [(1, *pair, None) for pair in examples]
    )
    expected = [
        ("BLUE BALL", "sports"),
        ("blue ball", "sports"),
        (None, "home"),
        ("", "home"),
    ]
    unlabeled_df = make_source_df(
        spark, "products", [(2, name, None, None) for name, _ in expected]
    )
    predictions_df = imputation.predict_categories(train_df, unlabeled_df)
    assert_rows(predictions_df.select("name", "predicted_category"), expected)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_recommendations_are_unseen_ranked_and_beat_popularity_baseline(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)

    def load_purchases(condition: str) -> dict[int, set[int]]:
        sql = (
            "SELECT customer_id, product_id FROM shop_orders JOIN shop_order_items USING (order_id)"
            f" WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND {condition}"
        )
        return products_by_customer(collect_rows(run_sql(sql, data_dir)))

    train = load_purchases("order_date < '2025-10-01'")
    holdout = load_purchases("order_date >= '2025-10-01'")
    baseline = best_sellers(train)
    rows_by_customer = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, data_dir).collect()):
        rows_by_customer[row.customer_id].append(row)
    recommended = {
        key: [row.product_id for row in rows_by_customer[key]] for key in train
    }
    for key, purchased in train.items():
        scores = [row.score for row in rows_by_customer[key]]
        assert [row.position for row in rows_by_customer[key]] == list(
            range(1, len(baseline[key]) + 1)
        )
        assert len(set(recommended[key]) - purchased) == len(baseline[key])
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )

    def count_hits(predictions: dict[int, list[int]]) -> int:
        return sum(
            not holdout.get(key, set()).isdisjoint(predictions[key]) for key in train
        )

    assert count_hits(recommended) > count_hits(baseline)


def test_best_sellers_exclude_only_already_purchased_products(spark, awkward_dir):
    purchases_df = build_purchases(
        **read_extracts(spark, awkward_dir, "orders", "order_items")
    )
    purchases = products_by_customer(
        collect_rows(purchases_df.select("customer_id", "product_id"))
    )
    expected = best_sellers(purchases)
    assert {len(products) for products in expected.values()} > {0, 5}
    pairs = [
        (key, product) for key, products in expected.items() for product in products
    ]
    assert_rows(Recommender(purchases_df).best_sellers, pairs)


def test_all_high_confidence_neighbours_are_retained(spark):
    baskets = [(order, product) for order in range(5) for product in range(16)]
    purchases_df = create_local_df(spark, baskets, "order_id bigint, product_id bigint")
    recommender = Recommender(
        purchases_df.withColumn("customer_id", purchases_df.order_id)
    )
    assert recommender.neighbours().where("product_id = 0").count() == 15


def test_large_vocabulary_retains_rare_tokens(spark):
    words = map("".join, spellings("abcdefghijklmnopqrstuvw", repeat=4))
    filler = " ".join(islice(words, 2**18 + 10))
    examples = [
        (filler, "home"),
        (filler, "home"),
        (filler, "sports"),
        ("zebra", "sports"),
    ]
    train_df = make_source_df(
        spark, "products", [(1, *pair, None) for pair in examples]
    )
    unlabeled_df = make_source_df(spark, "products", [(2, "zebra", None, None)])
    assert (
        imputation.predict_categories(train_df, unlabeled_df).first().predicted_category
        == "sports"
    )
