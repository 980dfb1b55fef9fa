"""Streaming order counts by store and current status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.incremental.source_table import SourceTable
from tillhouse.incremental.versioned import VersionedTable
from tillhouse.schema import feed_schema
from tillhouse.streaming.job import StreamJob

_COUNTS_SCHEMA = "store_id bigint, status string, nb_orders bigint"


class StatusCountStream(StreamJob):
    """Decrements the count of each changed order's previous group and increments its new one.

    Changes are applied however late they arrive, so every order's current state is kept in a table.
    """

    schemas = (feed_schema("orders"),)

    def __init__(self, spark: SparkSession, root: str, **options):
        super().__init__(spark, root, **options)
        self._orders = SourceTable(spark, root, "orders", self._ranges)
        self._counts = VersionedTable(spark, f"{root}/counts", _COUNTS_SCHEMA)

    def start(self, changes: DataFrame) -> list[StreamingQuery]:
        return [self._start_batches(changes, self._write)]

    def result(self) -> DataFrame:
        store_total = F.sum("nb_orders").over(Window.partitionBy("store_id"))
        return self._counts.read(self.version).withColumn(
            "share", F.col("nb_orders") / store_total
        )

    def _write(self, changes: DataFrame, version: int) -> None:
        deltas = self._orders.merge_signed(version, changes).select(
            "store_id", "status", "sign"
        )
        groups = (
            self._counts.read(version - 1).union(deltas).groupBy("store_id", "status")
        )
        counts = groups.agg(F.sum("nb_orders").alias("nb_orders"))
        self._counts.write(version, counts.filter(F.col("nb_orders") > 0))
