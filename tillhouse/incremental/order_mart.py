"""Incrementally update the order mart from order, order line and customer changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental.batches import BatchLog
from tillhouse.incremental.source_table import SourceTable
from tillhouse.incremental.versioned import (
    IdRangePartitioning,
    KeyedTable,
    VersionedTable,
)
from tillhouse.models.marts import ORDER_MART, ORDER_MART_SCHEMA, build_order_mart
from tillhouse.operators.frames import union_all
from tillhouse.schema import FEEDS
from tillhouse.session import run_concurrently
from tillhouse.storage import materialize

# Secondary keys for looking up a changed customer's orders and an affected order's lines.
_SECONDARY_KEYS = {"orders": "customer_id", "order_items": "order_id"}


class OrderMartJob:
    """Recomputes only the orders affected by each batch, with the same result as a full rebuild.

    To resume, create the job with the same root directory. Products have no change feed and are
    static after the initial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partitioning: IdRangePartitioning = IdRangePartitioning(),
    ):
        self.log = BatchLog(spark, root)
        self._spark = spark
        self._sources = {
            name: SourceTable(
                spark, root, name, partitioning, _SECONDARY_KEYS.get(name)
            )
            for name in FEEDS
        }
        self._products = VersionedTable(
            spark, f"{root}/repeated_products", "product_id bigint"
        )
        self._mart = KeyedTable(
            spark, f"{root}/{ORDER_MART}", ORDER_MART_SCHEMA, ["order_id"], partitioning
        )

    def load(self, extracts: Mapping[str, DataFrame]) -> bool:
        """Run the initial load of the four sources and the mart. Return False if already loaded."""
        return self.log.apply_once(
            "extract", lambda version: self._load(version, extracts)
        )

    def apply(self, batch_name: str, changes: Mapping[str, DataFrame]) -> bool:
        """Merge a batch of all three feeds, keyed by source. Return False if already applied."""
        return self.log.apply_once(
            batch_name, lambda version: self._apply(version, changes)
        )

    def mart(self) -> DataFrame:
        """Return the latest committed version of the mart."""
        return self._mart.read(self.log.version)

    def _load(self, version: int, extracts: Mapping[str, DataFrame]) -> None:
        tables = self._sources
        run_concurrently(
            self._spark, lambda name: tables[name].load(version, extracts[name]), tables
        )
        # Products affect this mart only through join fan-out from duplicate ids.
        duplicate_counts = (
            extracts["products"]
            .distinct()
            .groupBy("product_id")
            .count()
            .filter("count > 1")
        )
        copy_index = F.explode(F.sequence(F.lit(1), "count"))
        self._products.write(
            version, duplicate_counts.dropna().withColumn("copy", copy_index)
        )
        sources = {source: table.rows(version) for source, table in tables.items()}
        self._mart.load(
            version, build_order_mart(products=self._products.read(version), **sources)
        )

    def _apply(self, version: int, changes: Mapping[str, DataFrame]) -> None:
        customers, orders, order_items = map(
            self._sources.get, ("customers", "orders", "order_items")
        )

        def merge_source(source: str) -> DataFrame:
            """Merge one source's changes and return rows containing the affected order ids."""
            if source != "customers":
                return self._sources[source].merge_signed(version, changes[source])
            customers.merge(version, changes[source])
            # Orders assigned to the customer in this batch are already covered by the orders feed.
            return orders.rows(
                version - 1, only=changes[source].select("customer_id").dropna()
            )

        affected_dfs = run_concurrently(self._spark, merge_source, FEEDS).values()
        affected_ids = materialize(
            union_all(df.select("order_id") for df in affected_dfs).distinct()
        )
        # Keep null order ids: those orders are in the mart too, and customer changes can affect them.
        affected_orders = materialize(orders.rows(version, only=affected_ids))
        rebuilt_rows = build_order_mart(
            customers=customers.rows(
                version, only=affected_orders.select("customer_id").dropna()
            ),
            products=self._products.read(0),
            orders=affected_orders,
            order_items=order_items.rows(version, only=affected_ids.dropna()),
        )
        self._mart.replace(version, affected_ids, rebuilt_rows)
