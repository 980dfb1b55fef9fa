"""Incrementally update the category mart from line changes, with exact distinct order counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental.batches import BatchLog
from tillhouse.incremental.source_table import SourceTable
from tillhouse.incremental.versioned import (
    IdRangePartitioning,
    KeyedTable,
    StaticTable,
    VersionedTable,
)
from tillhouse.models.marts import CATEGORY_MART, build_weighted_lines
from tillhouse.operators.frames import sum_or_zero, union_all
from tillhouse.schema import MONEY_TOTAL
from tillhouse.session import run_concurrently
from tillhouse.storage import materialize

_ORDER_CATEGORY_KEYS = ["order_id", "product_category"]
_SUPPORT_SCHEMA = "order_id bigint, product_category string, n_lines bigint"
_TOTALS_COLUMNS = ["nb_orders", "n_lines", "n_priced", "revenue"]
_TOTALS_SCHEMA = (
    "product_category string, nb_orders bigint, n_lines bigint, n_priced bigint,"
    f" revenue {MONEY_TOTAL}"
)


class CategoryMartJob:
    """Maintains category totals by adding a batch's new lines and retracting those it replaces.

    Distinct counts are not additive, so the job also stores a support count: the number of lines
    per order and category. An order counts toward a category while its support count is positive.
    The extract's counts are stored once as a baseline, and batches rewrite only the deltas from it.
    To resume, create the job with the same root directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partitioning: IdRangePartitioning = IdRangePartitioning(),
    ):
        self.log = BatchLog(spark, root)
        self._spark = spark
        self._lines = SourceTable(spark, root, "order_items", partitioning)
        self._products = SourceTable(spark, root, "products", partitioning)
        support_dir = f"{root}/lines_per_order"
        table_args = (_SUPPORT_SCHEMA, _ORDER_CATEGORY_KEYS, partitioning)
        self._support = KeyedTable(spark, support_dir, *table_args)
        self._loaded_support = StaticTable(spark, f"{support_dir}_extract", *table_args)
        self._totals = VersionedTable(spark, f"{root}/{CATEGORY_MART}", _TOTALS_SCHEMA)

    def load(self, order_items: DataFrame, products: DataFrame) -> bool:
        """Run the initial load of both sources and the mart. Return False if already loaded."""
        extracts = {self._lines: order_items, self._products: products}

        def write_version(version: int) -> None:
            run_concurrently(
                self._spark,
                lambda table: table.load(version, extracts[table]),
                extracts,
            )
            signed_lines = self._lines.rows(version).withColumn("sign", F.lit(1))
            deltas = _compute_deltas(signed_lines, self._products.rows(version))
            self._loaded_support.load(version, _filter_line_count_changes(deltas))
            self._support.start_empty()
            self._add_up(
                version,
                deltas,
                _filter_line_count_changes(deltas).withColumn("nb_orders", F.lit(1)),
            )

        return self.log.apply_once("extract", write_version)

    def apply(self, batch_name: str, changes: DataFrame) -> bool:
        """Merge a batch of order line changes. Return False if already applied."""

        def write_version(version: int) -> None:
            signed_lines = self._lines.merge_signed(version, changes)
            products = self._products.rows(0, only=signed_lines.select("product_id"))
            self._absorb(version, _compute_deltas(signed_lines, products))

        return self.log.apply_once(batch_name, write_version)

    def mart(self) -> DataFrame:
        """Return the latest committed version of the mart."""
        revenue = F.when(F.col("n_priced") > 0, F.col("revenue")).alias("total_revenue")
        return self._totals.read(self.log.version).select(
            "product_category", "nb_orders", revenue
        )

    def _absorb(self, version: int, deltas: DataFrame) -> None:
        """Apply this version's line deltas to the support counts and the category totals."""
        count_deltas = _filter_line_count_changes(deltas)
        n_lines = F.col("n_lines")
        baseline = self._loaded_support.matching(
            version - 1, count_deltas.select(*_ORDER_CATEGORY_KEYS)
        )
        prior_deltas = self._support.matching(
            version - 1, count_deltas.select(*_ORDER_CATEGORY_KEYS)
        )
        grouped_counts = union_all(
            [
                baseline.withColumnRenamed("n_lines", "loaded"),
                prior_deltas.withColumn("was", n_lines),
                count_deltas,
            ]
        ).groupBy(*_ORDER_CATEGORY_KEYS)
        new_count, old_count = (
            sum_or_zero("loaded") + sum_or_zero(name) for name in ("n_lines", "was")
        )
        order_count_delta = (
            (new_count > 0).cast("int") - (old_count > 0).cast("int")
        ).alias("nb_orders")
        support = materialize(
            grouped_counts.agg(F.sum(n_lines).alias("n_lines"), order_count_delta)
        )
        self._support.replace(version, support, support.filter(n_lines != 0))
        self._add_up(version, deltas, support)

    def _add_up(self, version: int, deltas: DataFrame, order_deltas: DataFrame) -> None:
        order_count_deltas = order_deltas.select("product_category", "nb_orders")
        totals = (
            union_all([self._totals.read(version - 1), deltas, order_count_deltas])
            .groupBy("product_category")
            .agg(*(sum_or_zero(name).alias(name) for name in _TOTALS_COLUMNS))
        )
        self._totals.write(version, totals.filter(F.col("n_lines") > 0))


def _compute_deltas(signed_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the net change in line counts and revenue per order and category."""
    sign, weight = F.col("sign"), F.col("weight")
    weighted_lines = build_weighted_lines(signed_lines, products)
    deltas = weighted_lines.groupBy(*_ORDER_CATEGORY_KEYS).agg(
        F.sum(sign * weight).alias("n_lines"),
        sum_or_zero(F.when(F.col("revenue").isNotNull(), sign * weight)).alias(
            "n_priced"
        ),
        sum_or_zero(sign * F.col("revenue")).alias("revenue"),
    )
    return materialize(deltas)


def _filter_line_count_changes(deltas: DataFrame) -> DataFrame:
    return deltas.filter(F.col("order_id").isNotNull() & (F.col("n_lines") != 0))
