"""Predefined queries that train a model, apply it and log its holdout metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import customer_activity
from tillhouse.analytics.trends import revenue_series
from tillhouse.ml import forecast, imputation
from tillhouse.ml.cancellation import (
    CancellationModel,
    build_order_features,
    evaluate_risk_scores,
)
from tillhouse.ml.clusters import Segmentation
from tillhouse.ml.recommendations import Recommender, build_purchases
from tillhouse.models.marts import build_order_mart
from tillhouse.operators.frames import cast_decimals_to_double
from tillhouse.sources.tables import read_extracts, read_sources
from tillhouse.sources.warehouse import round_trip_table
from tillhouse.storage import materialize, create_scratch_dir

log = logging.getLogger(__name__)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's standardized recency, order count and revenue, and their cluster."""
    customers = customer_activity(
        **read_sources(spark, data_dir, "orders", "order_items")
    )
    model_dir = create_scratch_dir(spark, "model")
    Segmentation.fit(customers).save(spark, model_dir)
    return Segmentation.load(spark, model_dir).assign(customers)


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Train on orders before the cutoff and score the cancellation risk of those on or after it."""
    sources = read_sources(spark, data_dir, "orders", "customers", "order_items")
    features = materialize(build_order_features(sources))
    is_train = F.col("order_date") < cutoff
    model_dir = create_scratch_dir(spark, "model")
    CancellationModel.fit(features.filter(is_train)).save(spark, model_dir)
    scores = materialize(
        CancellationModel.load(spark, model_dir).score(features.filter(~is_train))
    )
    log.info(
        "cancellation risk on the held-out orders: %s", evaluate_risk_scores(scores)
    )
    return scores


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily revenue forecast against a mean baseline over the last four weeks."""
    series = revenue_series(build_order_mart(**read_sources(spark, data_dir)))
    backtest_results = materialize(cast_decimals_to_double(forecast.backtest(series)))
    log.info(
        "mean absolute error of daily revenue: %s",
        forecast.compute_forecast_errors(backtest_results),
    )
    return backtest_results


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for products without a valid one and for the holdout products."""
    products = materialize(
        imputation.assign_splits(**read_sources(spark, data_dir, "products"))
    )
    is_train = F.col("role") == "train"
    predictions = imputation.predict_categories(
        products.filter(is_train), products.filter(~is_train)
    )
    proposals = round_trip_table("proposals.product_categories", predictions)
    log.info(
        "accuracy on the held-out products: %s",
        imputation.compute_holdout_accuracy(proposals),
    )
    return proposals.select("product_id", "role", "category", "predicted_category")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Recommend five new products per customer, training on purchases before the cutoff."""
    purchases = materialize(
        build_purchases(**read_extracts(spark, data_dir, "orders", "order_items"))
    )
    is_train = F.col("order_date") < cutoff
    recommender = Recommender(purchases.filter(is_train))
    recommendations = round_trip_table("marts.recommendations", recommender.recommend())
    log.info(
        "hit rates: %s",
        recommender.hit_rates(recommendations, purchases.filter(~is_train)),
    )
    return recommendations
