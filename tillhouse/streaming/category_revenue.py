"""Daily revenue and distinct orders per category, from the stream of new order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import to_utc_date
from tillhouse.incremental.freshness import is_late
from tillhouse.incremental.versioned import VersionedTable
from tillhouse.models.marts import build_weighted_lines
from tillhouse.operators.frames import sum_or_zero, union_all
from tillhouse.schema import INSERT, MONEY_TOTAL, feed_schema
from tillhouse.storage import materialize
from tillhouse.streaming.job import StreamJob

_GROUP_KEYS = ["day", "product_category"]
_COUNTED_ORDERS_SCHEMA = "order_id bigint, day date, product_category string"
_TOTALS_SCHEMA = (
    "day date, product_category string, n_lines bigint, nb_orders bigint,"
    f" total_revenue {MONEY_TOTAL}"
)


class CategoryRevenueStream(StreamJob):
    """Maintains totals per UTC day of ``changed_at`` and category. Late lines go to a side output.

    An exact distinct count requires tracking all orders seen so far. They are range-partitioned by
    order id, so each micro-batch reads only the ranges it touches.
    """

    schemas = (feed_schema("order_items"),)

    def __init__(self, spark: SparkSession, root: str, products: DataFrame, **options):
        super().__init__(spark, root, **options)
        self._products = products
        self._counted = self._keyed_table(
            "counted_orders", _COUNTED_ORDERS_SCHEMA, "order_id", *_GROUP_KEYS
        )
        self._totals = VersionedTable(spark, f"{root}/totals", _TOTALS_SCHEMA)

    def start(self, changes: DataFrame) -> list[StreamingQuery]:
        return [
            self._start_once_each(changes.filter(F.col("op") == INSERT), self._write)
        ]

    def result(self) -> DataFrame:
        return self._totals.read(self.version)

    def late_changes(self) -> DataFrame:
        """Return the late-arriving inserts that were excluded from the totals."""
        return self._appended("late", self.schemas[0])

    def _write(self, lines: DataFrame, version: int) -> None:
        self._append("late", lines.filter(is_late()), version)
        orders = materialize(
            build_weighted_lines(lines.filter(~is_late()), self._products)
            .groupBy(
                "order_id", to_utc_date("changed_at").alias("day"), "product_category"
            )
            .agg(
                F.sum("weight").alias("n_lines"),
                F.sum("revenue").alias("total_revenue"),
            )
        )
        new_orders = self._counted.add_unseen(version, orders.dropna(subset="order_id"))
        increments = new_orders.select(*_GROUP_KEYS, F.lit(1).alias("nb_orders"))
        grouped = union_all(
            [self._totals.read(version - 1), orders, increments]
        ).groupBy(*_GROUP_KEYS)
        counts = (sum_or_zero(name).alias(name) for name in ("n_lines", "nb_orders"))
        revenue = F.sum("total_revenue").alias("total_revenue")
        self._totals.write(version, grouped.agg(*counts, revenue))
