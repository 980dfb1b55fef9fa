"""The order mart partitioned by month, so a date range can be backfilled independently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import month_start
from tillhouse.models.marts import ORDER_MART, ORDER_MART_COLUMNS, ORDER_MART_SCHEMA
from tillhouse.storage import materialize


class MonthlyOrderMart:
    """Order mart with one Parquet partition per ``order_date`` month, plus one for null dates."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path = f"{root}/{ORDER_MART}"

    def store(self, mart: DataFrame) -> None:
        """Overwrite the entire mart."""
        self._write(mart, "static")

    def read(self) -> DataFrame:
        """Read the mart without its partition column."""
        return self._stored().select(*ORDER_MART_COLUMNS)

    def backfill(self, corrected: DataFrame, start: date, end: date) -> None:
        """Replace rows dated ``start`` to ``end``, inclusive, with those from a corrected mart.

        Partitions outside the range are untouched. In a partially covered month, rows outside
        the range are preserved.
        """
        in_range = F.col("order_date").between(start, end)
        existing = self._stored().filter(
            F.col("month").between(start.replace(day=1), end)
        )
        preserved = existing.filter(~in_range).select(*ORDER_MART_COLUMNS)
        merged = materialize(corrected.filter(in_range).unionByName(preserved))
        populated_months = merged.select(month_start("order_date")).distinct()
        stale_months = (
            existing.select("month").distinct().subtract(populated_months).collect()
        )
        self._write(merged, "dynamic")
        # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
        for (month,) in stale_months:
            merged.limit(0).write.mode("overwrite").parquet(
                f"{self._path}/month={month}"
            )

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(f"{ORDER_MART_SCHEMA}, month date").parquet(
            self._path
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        """Write monthly partitions, rebalancing to avoid small files and split skewed months."""
        rebalanced = df.withColumn("month", month_start("order_date")).hint(
            "rebalance", "month"
        )
        writer = rebalanced.write.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self._path, mode="overwrite", partitionBy="month")
