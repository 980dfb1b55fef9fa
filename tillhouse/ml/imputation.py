"""Impute missing or invalid product categories from product names."""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import filter_unique_keys
from tillhouse.operators.frames import sum_or_zero
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import CATEGORIES
from tillhouse.storage import materialize

# Products whose id is a multiple of this are held out from training to measure accuracy.
HOLDOUT_EVERY = 5

# Additive smoothing: the pseudocount added for each vocabulary word in each category.
SMOOTHING = 0.05


def assign_splits(products: DataFrame) -> DataFrame:
    """Assign each product with a unique id to the ``train``, ``holdout`` or ``impute`` split."""
    has_valid_category = F.col("category").isin(*CATEGORIES)
    split = (
        F.when(
            has_valid_category & (F.col("product_id") % HOLDOUT_EVERY == 0), "holdout"
        )
        .when(has_valid_category, "train")
        .otherwise("impute")
    )
    return filter_unique_keys(products, "product_id").withColumn("role", split)


def predict_categories(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to each distinct product using naive Bayes on its name's words.

    The model is a table of word counts, so the vocabulary is never truncated. Names with only
    out-of-vocabulary words get the most common category.
    """
    class_counts = dict(sorted(train_df.groupBy("category").count().collect()))
    if len(class_counts) < 2:
        return products.withColumn(
            "predicted_category", F.lit((*class_counts, *CATEGORIES)[0])
        )
    count_cols = {
        category: f"_seen_{index}" for index, category in enumerate(class_counts)
    }
    count_aggs = (
        F.count_if(F.col("category") == key).alias(name)
        for key, name in count_cols.items()
    )
    word_counts = materialize(
        _tokenize_names(train_df).groupBy("word").agg(*count_aggs)
    )
    vocab_size, *totals = word_counts.agg(
        F.count("*"), *map(F.sum, count_cols.values())
    ).first()

    def score_category(category: str, total: int) -> Column:
        likelihood = (F.col(count_cols[category]) + SMOOTHING) / (
            total + SMOOTHING * vocab_size
        )
        return log(class_counts[category]) + sum_or_zero(F.log(likelihood))

    scores = F.array(*map(score_category, class_counts, totals))
    best_position = F.array_position(scores, F.array_max(scores)).cast("int")
    prediction = F.element_at(F.lit(list(class_counts)), best_position).alias(
        "predicted_category"
    )
    return (
        lookup_join(_tokenize_names(products), word_counts, "word")
        .groupBy(*products.columns)
        .agg(prediction)
    )


def compute_holdout_accuracy(predictions: DataFrame) -> float | None:
    """Compute category prediction accuracy on holdout products with a non-null name."""
    holdout_df = predictions.filter(
        (F.col("role") == "holdout") & F.col("name").isNotNull()
    )
    is_correct = F.col("predicted_category") == F.col("category")
    return holdout_df.agg(F.avg(is_correct.cast("int"))).first()[0]


def _tokenize_names(products: DataFrame) -> DataFrame:
    """Explode each name into one row per distinct ``word``. Null or empty names yield ``""``."""
    name = F.lower(F.coalesce("name", F.lit("")))
    return products.withColumn(
        "word", F.explode(F.array_distinct(F.split(name, r"\P{L}+")))
    )
