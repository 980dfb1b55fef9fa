"""Row numbering and ranking that avoid single-partition sorts of large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import create_local_df
from tillhouse.storage import materialize


def add_row_numbers(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a consecutive, 1-based ``position`` column to a table of any size.

    ``order_by`` must define a total order. Rows are sorted in parallel and materialized to fix the
    partition boundaries. Each position is the row's index within its partition plus the row counts
    of all preceding partitions. Only one row per partition is collected and broadcast.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, next_position = [], 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_position - min_row_id))
        next_position += row_count
    offsets_df = create_local_df(df.sparkSession, offsets, "_range int, _shift bigint")
    position = (F.col("_place") + F.col("_shift")).alias("position")
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        position, *df.columns
    )


def rank_aggregated_rows(
    aggregated_df: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Sort and number a report that is already aggregated to one row per day or label.

    If the row count grows with the input data, use :func:`add_row_numbers`.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return aggregated_df.withColumn("position", position).orderBy("position")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``.

    Spark applies the limit in each task before the shuffle, so a large group does not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)
