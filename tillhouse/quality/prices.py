"""Per-product price statistics and outlier detection for order lines.

Lines are pre-aggregated by product and price to limit skew: a best seller contributes only one row
per distinct price.
"""

from collections.abc import Iterator
from itertools import count
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import ratio, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import RunningAggregate, with_running_aggregates
from tillhouse.storage import materialize, drop_materialized

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"

# Split prices in cents into two digits in this base before squaring, so sums fit in decimal(38,0).
_BASE = 10**9
_BAND_COLUMNS = ("product_id", "n_prices", "n_kept", "low", "high", "total")


def _count_lines_by_price(lines: DataFrame) -> DataFrame:
    priced_lines = lines.filter(
        F.col("product_id").isNotNull() & F.col("unit_price").isNotNull()
    )
    return priced_lines.groupBy("product_id", "unit_price").agg(
        F.count("*").alias("n_lines")
    )


def compute_median_prices(lines: DataFrame) -> DataFrame:
    """Compute each product's exact ``median_price`` over its lines with a positive price."""
    price = F.col("unit_price")
    n_lines = F.col("n_lines")
    counts = with_running_aggregates(
        _count_lines_by_price(lines.filter(price > 0)),
        keys=["product_id"],
        order=["unit_price"],
        slot=F.floor(F.sqrt(price)),
        cheaper=RunningAggregate(F.sum, n_lines),
        dearer=RunningAggregate(F.sum, n_lines, later=True),
    )
    middle_prices = counts.filter(
        F.abs(F.zeroifnull("cheaper") - F.zeroifnull("dearer")) <= n_lines
    )
    median = (F.min(price) + F.max(price)) / 2
    return middle_prices.groupBy("product_id").agg(median.alias("median_price"))


def find_price_outliers(lines: DataFrame, factor: int = 5) -> DataFrame:
    """Return lines priced at or below zero, or over ``factor`` times off the product's median."""
    price = F.col("unit_price")
    median = F.col("median_price")
    reason = (
        F.when(price < 0, "negative")
        .when(price == 0, "zero")
        .when(price > median * factor, "high")
        .when(price * factor < median, "low")
    )
    flagged_lines = lookup_join(
        lines, compute_median_prices(lines), "product_id"
    ).withColumn("reason", reason)
    return flagged_lines.filter(F.col("reason").isNotNull()).select(
        "item_id", "order_id", "product_id", "unit_price", "median_price", "reason"
    )


def compute_price_bands(lines: DataFrame, n_stddevs: int = 3) -> DataFrame:
    """Compute each product's normal price range using iterative sigma clipping.

    Each iteration drops prices more than ``n_stddevs`` sample standard deviations from the mean of
    the remaining prices. These always form a contiguous range, so an iteration stores only one row
    per product. A product converges and leaves the loop once neither endpoint is an outlier.
    """
    cents = (F.col("unit_price") * 100).cast("bigint").alias("cents")
    prices = materialize(
        _count_lines_by_price(lines).select("product_id", cents, "n_lines")
    )
    inliers = prices.withColumn("n_prices", F.lit(None).cast("bigint"))
    has_outliers = (F.col("floor") > F.col("low")) | (F.col("ceiling") < F.col("high"))

    converged_dfs, previous_bands = [], []
    for iteration in count():
        bands = materialize(
            _with_outlier_bounds(_compute_price_stats(inliers), n_stddevs)
        )
        drop_materialized(*previous_bands)
        converged_df = bands.filter(~has_outliers).select(
            *_BAND_COLUMNS, F.lit(iteration).alias("n_rounds")
        )
        if bands.filter(has_outliers).isEmpty():
            converged_dfs.append(converged_df)
            break
        converged_dfs.append(materialize(converged_df))
        bounds = bands.filter(has_outliers).select(
            "product_id", "n_prices", "floor", "ceiling"
        )
        prices_with_bounds = lookup_join(prices, bounds, "product_id", "inner")
        previous_bands = [bands]
        inliers = prices_with_bounds.filter(
            F.col("cents").between(F.col("floor"), F.col("ceiling"))
        )
    drop_materialized(prices)

    return union_all(converged_dfs).select(
        "product_id",
        "n_prices",
        "n_kept",
        ratio(F.col("total"), F.col("n_kept") * 100).alias("mean_price"),
        (F.col("low") / 100).alias("low_price"),
        (F.col("high") / 100).alias("high_price"),
        "n_rounds",
    )


def _compute_price_stats(prices: DataFrame) -> DataFrame:
    """Compute the count, range, sum and three sum-of-squares terms of each product's prices."""
    n_lines = F.col("n_lines").cast(_INTEGER_DECIMAL_TYPE)
    high_digit = F.expr(f"cents div {_BASE}")
    low_digit = F.col("cents") % _BASE
    terms = (low_digit * low_digit, 2 * high_digit * low_digit, high_digit * high_digit)
    return prices.groupBy("product_id").agg(
        F.coalesce(F.max("n_prices"), F.sum("n_lines")).alias("n_prices"),
        F.sum("n_lines").alias("n_kept"),
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
        F.sum(F.col("cents") * n_lines).alias("total"),
        F.array(*(F.sum(term * n_lines) for term in terms)).alias("squares"),
    )


def _with_outlier_bounds(bands: DataFrame, n_stddevs: int) -> DataFrame:
    """Add inclusive ``floor`` and ``ceiling`` bounds, in cents, for non-outlier prices.

    The bounds solve ``|price - mean| <= n_stddevs * stddev`` in integer arithmetic, so a price
    exactly on the boundary is kept. Intermediate values can overflow any SQL type, so the
    calculation uses Python integers, once per product.
    """
    base = _BASE

    def compute_bounds(band: dict) -> tuple[int, int]:
        n, total = band["n_kept"], int(band["total"])
        sum_squares = sum(
            int(term) * base**power for power, term in enumerate(band["squares"])
        )
        scaled_margin = isqrt(
            n_stddevs**2 * n * (n * sum_squares - total**2) // max(n - 1, 1)
        )
        return max(band["low"], -((scaled_margin - total) // n)), min(
            band["high"], (total + scaled_margin) // n
        )

    def add_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            floors, ceilings = map(
                pa.array, zip(*map(compute_bounds, batch.to_pylist()))
            )
            yield batch.append_column("floor", floors).append_column(
                "ceiling", ceilings
            )

    return bands.mapInArrow(
        add_bounds, f"{bands.schema.toDDL()}, floor bigint, ceiling bigint"
    )
