"""Predict order cancellation risk from historical orders."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.models.enrichment import line_total
from tillhouse.operators.cleaning import filter_unique_keys
from tillhouse.operators.frames import ratio
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import COUNTRIES, SEGMENTS

# Stores and customers are target-encoded by their historical cancellation rate. Each rate is
# smoothed towards the shop-wide rate with a prior weight of PRIOR_ORDERS orders.
HISTORY_KEYS = ("store_id", "customer_id")
PRIOR_ORDERS = 8

# Risk scores are rounded to this many decimal places when estimating ROC AUC.
ROC_DECIMALS = 4

_CATEGORICAL_VALUES = {"country": COUNTRIES, "segment": SEGMENTS}
_FEATURE_COLUMNS = [
    *(f"{key}_lean" for key in HISTORY_KEYS),
    *(
        f"{name}_{value}"
        for name, values in _CATEGORICAL_VALUES.items()
        for value in values
    ),
    *("log_lines", "log_amount"),
]


def build_order_features(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Build the features known at order time for each order with a unique id and a non-null date.

    ``label`` is 1 for cancelled orders, 0 for shipped orders and null otherwise.
    """
    orders = filter_unique_keys(sources["orders"], "order_id").dropna(
        subset="order_date"
    )
    category_aggs = (
        _min_valid_value(name, values) for name, values in _CATEGORICAL_VALUES.items()
    )
    customers = sources["customers"].groupBy("customer_id").agg(*category_aggs)
    order_items = sources["order_items"]
    order_totals = order_items.groupBy("order_id").agg(
        F.count("*").alias("n_lines"),
        F.sum(line_total(order_items)).cast("double").alias("amount"),
    )
    status = F.col("status")
    joined_df = lookup_join(orders, customers, "customer_id").join(
        order_totals, "order_id", "left"
    )
    return joined_df.select(
        *("order_id", "order_date", *HISTORY_KEYS, *_CATEGORICAL_VALUES),
        F.log1p(F.zeroifnull("n_lines")).alias("log_lines"),
        F.log1p(F.greatest("amount", F.lit(0.0))).alias("log_amount"),
        F.when(status == "cancelled", 1).when(status == "shipped", 0).alias("label"),
    )


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression with the store and customer histories used for target encoding."""

    records: Mapping[str, DataFrame]
    shop_rate: float
    intercept: float = 0.0
    weights: Mapping[str, float] | None = None

    @classmethod
    def fit(cls, features: DataFrame) -> "CancellationModel":
        """Fit on labelled rows from :func:`build_order_features`. With none, every risk is 0.5."""
        labelled_df = features.dropna(subset="label")
        count_aggs = [
            F.count("*").alias("n_settled"),
            F.count_if(labelled_df.label == 1).alias("n_lost"),
        ]
        num_labelled, num_cancelled = labelled_df.agg(*count_aggs).first()
        histories = {
            key: labelled_df.groupBy(key).agg(*count_aggs) for key in HISTORY_KEYS
        }
        untrained = cls(histories, shop_rate=(num_cancelled + 1) / (num_labelled + 2))
        if not num_labelled:
            return untrained
        train_df = untrained._with_inputs(labelled_df, leave_own_out=True).select(
            "label", *_FEATURE_COLUMNS
        )
        assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
        # With so few features, Newton's method needs a tenth as many passes as a gradient method.
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3
        )
        model = regression.fit(assembler.transform(storage.materialize(train_df)))
        weights = dict(zip(_FEATURE_COLUMNS, model.coefficients.toArray().tolist()))
        return cls(histories, untrained.shop_rate, model.intercept, weights)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CancellationModel":
        """Load a saved model from ``folder``."""
        histories = {
            key: spark.read.parquet(f"{folder}/records_by_{key}")
            for key in HISTORY_KEYS
        }
        return cls(histories, **storage.read_json(spark, f"{folder}/regression.json"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        for key, history_df in self.records.items():
            history_df.write.parquet(f"{folder}/records_by_{key}")
        params = {
            name: getattr(self, name) for name in ("shop_rate", "intercept", "weights")
        }
        storage.write_json(spark, f"{folder}/regression.json", params)

    def score(self, features: DataFrame) -> DataFrame:
        """Predict each order's cancellation ``risk``. ``label`` is passed through but not used."""
        terms = (F.col(name) * weight for name, weight in (self.weights or {}).items())
        risk = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        return self._with_inputs(features).select(
            "order_id", "label", risk.alias("risk")
        )

    def _with_inputs(self, orders: DataFrame, leave_own_out: bool = False) -> DataFrame:
        """Add the target-encoded and one-hot feature columns.

        Each ``*_lean`` column is a store's or customer's cancellation log odds minus the shop-wide
        log odds. Training uses leave-one-out encoding, as a new order is not in its own history.
        """
        total = F.col("n_settled")
        cancelled = F.col("n_lost")
        if leave_own_out:
            total = total - 1
            cancelled = cancelled - F.col("label")
        rate = (cancelled + PRIOR_ORDERS * self.shop_rate) / (total + PRIOR_ORDERS)
        log_odds_ratio = F.log(rate / (1 - rate)) - math.log(
            self.shop_rate / (1 - self.shop_rate)
        )
        df = orders
        for key, history_df in self.records.items():
            joined_df = lookup_join(df, history_df, key, base=orders)
            df = joined_df.select(
                *df.columns, F.zeroifnull(log_odds_ratio).alias(f"{key}_lean")
            )
        return df.withColumns(
            {
                f"{name}_{value}": F.col(name).eqNullSafe(value).cast("double")
                for name, values in _CATEGORICAL_VALUES.items()
                for value in values
            }
        )


def evaluate_risk_scores(scores: DataFrame) -> dict[str, float | None]:
    """Compute the cancellation rate, mean predicted risk and estimated ROC AUC on labelled rows."""
    positives = F.col("n_lost")
    negatives = F.col("n_kept")
    bins_df = (
        scores.dropna(subset="label")
        .groupBy(F.round("risk", ROC_DECIMALS).alias("level"))
        .agg(
            F.sum("label").cast("double").alias("n_lost"),
            F.sum(1 - F.col("label")).alias("n_kept"),
            F.sum("risk").alias("risk"),
        )
        .withColumn(
            "kept_below", F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
        )
    )
    concordant_pairs = F.sum(positives * F.col("kept_below"))
    metrics_df = bins_df.agg(
        ratio(F.sum(positives), F.sum(positives + negatives)).alias("mean_label"),
        ratio(F.sum("risk"), F.sum(positives + negatives)).alias("mean_risk"),
        ratio(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "estimated_area_under_roc"
        ),
    )
    return metrics_df.first().asDict()


def _min_valid_value(col_name: str, valid_values: Sequence[str]) -> Column:
    return F.min(F.when(F.col(col_name).isin(*valid_values), F.col(col_name))).alias(
        col_name
    )
