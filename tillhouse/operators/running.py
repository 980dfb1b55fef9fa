"""Running aggregates per key that avoid shuffling all rows of a key into one partition."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.storage import materialize


class RunningAggregate(NamedTuple):
    """``F.sum``, ``F.min`` or ``F.max`` over a key's preceding rows (following if ``later``)."""

    aggregate: Callable[[Column | str], Column]
    value: Column
    later: bool = False

    def over(
        self,
        name: str,
        partition_by: Sequence[str],
        order: Sequence[str],
        *order_prefix: Column
    ):
        """Aggregate column ``name`` over preceding or following rows, excluding the current row."""
        direction = F.desc if self.later else F.asc
        window = Window.partitionBy(*partition_by).orderBy(
            *order_prefix, *map(direction, order)
        )
        return self.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def with_range_buckets(df: DataFrame, *order: str) -> DataFrame:
    """Add ``stretch``, a roughly partition-sized bucket for :func:`with_running_aggregates`.

    ``order`` lists the keys, then the sort columns within a key, then any tiebreakers. Unlike time
    buckets, range buckets also split bursts of events. Their boundaries are sampled, so the result
    is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("stretch", F.spark_partition_id())
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slot: Column,
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates per key, sorted by ``order``; null where the window frame is empty.

    ``slot`` assigns rows to buckets, such as the hours of a timestamp, and must be non-decreasing
    in ``order``. Each window partition holds one key and bucket, preceded by a carry-over row with
    the aggregate from the key's other buckets.
    """
    bucket_keys = [*keys, "_slot"]
    value_exprs = {name: spec.value for name, spec in columns.items()}
    bucketed_df = df.withColumns(
        {"_slot": slot, "_carried": F.lit(False), **value_exprs}
    )

    bucket_totals_df = bucketed_df.groupBy(*bucket_keys).agg(
        *(spec.aggregate(name).alias(name) for name, spec in columns.items())
    )
    carryover_df = bucket_totals_df.select(
        *bucket_keys,
        F.lit(True).alias("_carried"),
        *(
            spec.over(name, keys, ["_slot"]).alias(name)
            for name, spec in columns.items()
        ),
    ).dropna(how="all", subset=list(columns))

    window_exprs = {
        name: spec.over(name, bucket_keys, order, F.desc("_carried"))
        for name, spec in columns.items()
    }
    combined_df = union_all([bucketed_df, carryover_df]).withColumns(window_exprs)
    return combined_df.filter(~F.col("_carried")).drop("_slot", "_carried")
