"""Compute near-real-time totals for new orders from the order and order line streams."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import to_micros, add_duration, time_bucket
from tillhouse.incremental.freshness import ALLOWED_DELAY, is_late
from tillhouse.incremental.versioned import IdRangePartitioning, KeyedTable
from tillhouse.models.enrichment import line_total
from tillhouse.operators.frames import sum_or_zero, union_all
from tillhouse.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_range_buckets,
)
from tillhouse.schema import INSERT, MONEY_TOTAL, feed_schema
from tillhouse.session import run_concurrently
from tillhouse.storage import materialize
from tillhouse.streaming.job import StreamJob

# A line matches an order if its event time falls within this window around the order's.
JOIN_WINDOW_BEFORE_ORDER = timedelta(minutes=10)
JOIN_WINDOW_AFTER_ORDER = timedelta(minutes=60)
_MAX_JOIN_OFFSET = max(JOIN_WINDOW_BEFORE_ORDER, JOIN_WINDOW_AFTER_ORDER)

# Join state is partitioned by time slot and evicted a whole partition at a time.
_SLOT_DURATION = timedelta(hours=6)
_SLOT_PARTITIONS = IdRangePartitioning(width=1)

_SOURCES = ("orders", "order_items")
_ORDER_COLUMNS = ["change_id", "order_id", "placed_at"]
_MEASURE_COLUMNS = ["nb_products", "total_amount"]
_MEASURES_SCHEMA = f"nb_products bigint, total_amount {MONEY_TOTAL}"
_CHANGE_KEY_SCHEMA = "change_id bigint, source string"
_TOTALS_SCHEMA = (
    f"change_id bigint, order_id bigint, placed_at timestamp, {_MEASURES_SCHEMA}"
)
_JOIN_STATE_SCHEMA = f"slot bigint, order_id bigint, {_CHANGE_KEY_SCHEMA}, changed_at timestamp, {_MEASURES_SCHEMA}"
_LATE_CHANGES_SCHEMA = (
    "source string, change_id bigint, order_id bigint, counted boolean"
)


class OrderTotalStream(StreamJob):
    """Stores each order on arrival and adds each line to its total once both have arrived.

    Orders and lines are evicted from the join state once the slower stream has advanced past any
    possible match. Eviction uses arrival time, so a fast source clock cannot expire state early.
    """

    schemas = tuple(map(feed_schema, _SOURCES))

    def __init__(self, spark: SparkSession, root: str, **options):
        super().__init__(spark, root, **options)
        self._totals = self._keyed_table("totals", _TOTALS_SCHEMA, "change_id")
        self._waiting = KeyedTable(
            spark,
            f"{root}/waiting",
            _JOIN_STATE_SCHEMA,
            ["slot", "order_id"],
            _SLOT_PARTITIONS,
        )

    def start(
        self, order_changes: DataFrame, line_changes: DataFrame
    ) -> list[StreamingQuery]:
        lines = _select_inserts(
            line_changes,
            "order_items",
            F.col("product_id").isNotNull().cast("bigint").alias("nb_products"),
            line_total(line_changes).alias("total_amount"),
        )
        changes = union_all([_select_inserts(order_changes, "orders"), lines])
        return [self._start_once_each(changes, self._write, _CHANGE_KEY_SCHEMA)]

    def result(self) -> DataFrame:
        return self._totals.read(self.version)

    def waiting(self) -> DataFrame:
        """Return the orders and lines buffered in the join state for future matches."""
        return self._waiting.read(self.version).drop("slot")

    def late_changes(self) -> DataFrame:
        """Return the deduplicated order and line inserts that arrived late.

        A change received too late is excluded from the totals. One received on time, but in a file
        delayed by more than a day, is ``counted``, though its matches may have been evicted.
        """
        return self._appended("late", _LATE_CHANGES_SCHEMA)

    def _write(self, changes: DataFrame, version: int) -> dict:
        prev_max_times = self._batches.latest() or {}
        batch_max_times = (
            changes.groupBy("source").agg(F.max(F.unix_micros("received_at"))).collect()
        )
        max_times = prev_max_times | {
            source: max(ts, prev_max_times.get(source, ts))
            for source, ts in batch_max_times
        }
        on_time_changes = changes.filter(~is_late())
        writes = [
            lambda: self._add_to_totals(on_time_changes, version),
            lambda: self._keep_waiting(
                on_time_changes,
                version,
                _get_earliest_active_slot(prev_max_times),
                _get_earliest_active_slot(max_times),
            ),
            lambda: self._list_late(
                changes, version, _get_earliest_active_slot(prev_max_times)
            ),
        ]
        run_concurrently(self.spark, lambda write: write(), writes)
        return max_times

    def _add_to_totals(self, on_time_changes: DataFrame, version: int) -> None:
        keyed_changes = on_time_changes.filter(F.col("order_id").isNotNull())
        slots = F.explode(
            F.array(_slot(-_MAX_JOIN_OFFSET), _slot(_MAX_JOIN_OFFSET))
        ).alias("slot")
        buffered_changes = self._waiting.matching(
            version - 1, keyed_changes.select(slots, "order_id")
        )
        new_orders = _select_placed_orders(
            on_time_changes.filter(F.col("source") == "orders")
        )
        increments = materialize(
            union_all(
                [new_orders, _compute_total_increments(buffered_changes, keyed_changes)]
            )
        )
        sums = [sum_or_zero(name).alias(name) for name in _MEASURE_COLUMNS]
        self._totals.rewrite(
            version,
            increments,
            lambda existing: union_all([existing, increments])
            .groupBy(*_ORDER_COLUMNS)
            .agg(*sums),
        )

    def _keep_waiting(
        self,
        on_time_changes: DataFrame,
        version: int,
        prev_min_slot: int,
        min_slot: int,
    ) -> None:
        new_changes = on_time_changes.filter(F.col("order_id").isNotNull()).withColumn(
            "slot", _slot()
        )
        expired_slots = self.spark.range(
            max(prev_min_slot, min_slot - _SLOT_PARTITIONS.partitions), min_slot
        )
        self._waiting.rewrite(
            version,
            new_changes.select("slot").union(expired_slots),
            lambda existing: union_all([existing, new_changes]).filter(
                F.col("slot") >= min_slot
            ),
        )

    def _list_late(self, changes: DataFrame, version: int, min_slot: int) -> None:
        late_changes = changes.filter(is_late() | (_slot(-_MAX_JOIN_OFFSET) < min_slot))
        audit_records = late_changes.select(
            "source", "change_id", "order_id", (~is_late()).alias("counted")
        )
        self._append("late", audit_records, version)


def _select_inserts(changes: DataFrame, source: str, *measures: Column) -> DataFrame:
    return changes.filter(F.col("op") == INSERT).select(
        F.lit(source).alias("source"),
        *("change_id", "order_id", "changed_at", "received_at"),
        *measures,
    )


def _select_placed_orders(changes: DataFrame, *columns: Column | str) -> DataFrame:
    return changes.select(
        "change_id", "order_id", F.col("changed_at").alias("placed_at"), *columns
    )


def _slot(offset: timedelta = timedelta()) -> Column:
    return time_bucket(add_duration("changed_at", offset), _SLOT_DURATION)


def _get_earliest_active_slot(max_times: dict[str, int]) -> int:
    """Return the earliest slot a future change can match. An idle stream blocks all eviction."""
    slowest_stream_time = min(max_times.get(source, -(2**63)) for source in _SOURCES)
    return (
        slowest_stream_time - to_micros(ALLOWED_DELAY + _MAX_JOIN_OFFSET)
    ) // to_micros(_SLOT_DURATION)


def _compute_total_increments(
    buffered_changes: DataFrame, new_changes: DataFrame
) -> DataFrame:
    """Compute increments to the totals: all lines for new orders, new lines for buffered orders.

    Each increment is the running sum of the order ID's lines at the end of the join window minus
    the running sum at its start. This avoids joining orders to lines, so the work stays linear
    however often an order ID repeats, and a hot key is spread across many tasks.
    """
    is_new = F.col("is_new")
    boundary_sign = F.col("edge")
    changes = union_all(
        [buffered_changes, new_changes.withColumn("is_new", F.lit(True))]
    )

    def build_event(offset: timedelta, sign: int) -> Column:
        return F.struct(
            add_duration("changed_at", offset).alias("moment"),
            F.lit(sign).alias("edge"),
        )

    window_bounds = F.array(
        build_event(-JOIN_WINDOW_BEFORE_ORDER, -1),
        build_event(JOIN_WINDOW_AFTER_ORDER, 1),
    )
    events = F.when(F.col("source") == "orders", window_bounds).otherwise(
        F.array(build_event(timedelta(), 0))
    )
    timeline = _select_placed_orders(
        changes, *_MEASURE_COLUMNS, is_new, F.inline(events)
    )
    running_sums = with_running_aggregates(
        with_range_buckets(timeline, "order_id", "moment", "edge", "change_id"),
        keys=["order_id"],
        order=["moment", "edge"],
        slot=F.col("stretch"),
        **{
            f"all_{name}": RunningAggregate(F.sum, F.col(name))
            for name in _MEASURE_COLUMNS
        },
        **{
            f"new_{name}": RunningAggregate(F.sum, F.when(is_new, F.col(name)))
            for name in _MEASURE_COLUMNS
        },
    )

    def compute_increment(name: str) -> Column:
        running_sum = F.when(is_new, F.col(f"all_{name}")).otherwise(
            F.col(f"new_{name}")
        )
        return F.sum(boundary_sign * running_sum).alias(name)

    return (
        running_sums.filter(boundary_sign != 0)
        .groupBy(*_ORDER_COLUMNS)
        .agg(*map(compute_increment, _MEASURE_COLUMNS))
    )
