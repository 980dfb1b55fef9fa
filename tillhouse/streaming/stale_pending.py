"""Alerts for new orders that are still pending two days after they were placed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import to_micros, add_duration, time_bucket
from tillhouse.incremental.freshness import ALLOWED_DELAY, is_late
from tillhouse.incremental.versioned import VersionedTable
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import DELETE, INSERT, feed_schema
from tillhouse.storage import CommitLog
from tillhouse.streaming.job import StreamJob

PENDING_TIMEOUT = timedelta(hours=48)

_TRACKED_CHANGES_SCHEMA = "change_id bigint, order_id bigint, store_id bigint, changed_at timestamp, state string"
_ALERTS_SCHEMA = (
    "change_id bigint, order_id bigint, store_id bigint, deadline timestamp"
)


class StalePendingStream(StreamJob):
    """Appends one alert per pending order that has no terminal event by its deadline.

    A terminal event is a shipment, cancellation or deletion. An alert is emitted once such an event
    can no longer arrive on time. Time advances with the timestamps of the whole feed, so an order
    needs no further change to trigger an alert. State holds only the orders still being tracked
    and the last day's terminal events.
    """

    schemas = (feed_schema("orders"),)

    def __init__(self, spark: SparkSession, root: str, **options):
        super().__init__(spark, root, **options)
        self._watched = VersionedTable(
            spark, f"{root}/watched", _TRACKED_CHANGES_SCHEMA
        )
        self._finishes = CommitLog(spark, f"{root}/_finishes")

    def start(self, changes: DataFrame) -> list[StreamingQuery]:
        valid_changes = changes.filter(F.col("order_id").isNotNull() & ~is_late())
        return [self._start_once_each(valid_changes, self._write)]

    def result(self) -> DataFrame:
        alerts = self._appended("alerts", _ALERTS_SCHEMA)
        flushed_paths = [
            f"{self.root}/released/batch={version}"
            for version in self._finished_versions()
        ]
        if not flushed_paths:
            return alerts
        return alerts.union(
            self.spark.read.schema(_ALERTS_SCHEMA).parquet(*flushed_paths)
        )

    def finish(self) -> None:
        """Flush the alerts that were deferred only because the source clock ran ahead.

        The flush is logged, so calling this again or resuming the job emits no duplicate alerts.
        """
        max_times = self._batches.latest()
        finished_versions = self._finished_versions()
        if (
            max_times
            and max_times["changed"] > max_times["received"]
            and self.version not in finished_versions
        ):
            deferred_orders = self._still_watched().filter(
                _is_alert_deferred(max_times)
            )
            self._alert("released", self.version, deferred_orders)
            self._finishes.append({"versions": [*finished_versions, self.version]})

    def _write(self, changes: DataFrame, version: int) -> dict:
        max_times = self._advance_clocks(changes)
        op = F.col("op")
        status = F.col("status")
        state = F.col("state")
        event_state = F.when(
            (op == DELETE) | status.isin("shipped", "cancelled"), "settling"
        ).when((op == INSERT) & (status == "pending"), "pending")
        events = union_all(
            [self._still_watched(), changes.withColumn("state", event_state)]
        )
        terminal_events = events.filter(state == "settling")
        unsettled_orders = _find_unsettled_orders(
            events.filter(state == "pending"), terminal_events
        )

        is_overdue = _is_overdue(min(max_times.values(), default=0))
        watermark = max_times.get("received", 0) - to_micros(ALLOWED_DELAY)
        tracked_dfs = [
            unsettled_orders.withColumn(
                "state", F.when(is_overdue, "alerted").otherwise("pending")
            ),
            terminal_events.filter(F.unix_micros("changed_at") >= watermark),
        ]
        self._watched.write(version, union_all(tracked_dfs))
        self._alert(
            "alerts", version, self._watched.read(version).filter(state == "alerted")
        )
        return max_times

    def _finished_versions(self) -> list[int]:
        """Return the IDs of the batches after which :meth:`finish` flushed alerts."""
        return (self._finishes.latest() or {}).get("versions", [])

    def _still_watched(self) -> DataFrame:
        """Return the changes tracked as of the last batch, excluding orders flushed since."""
        tracked_changes = self._watched.read(self.version)
        if self.version not in self._finished_versions():
            return tracked_changes
        return tracked_changes.filter(~_is_alert_deferred(self._batches.latest()))

    def _advance_clocks(self, changes: DataFrame) -> dict[str, int]:
        """Return the latest ``changed`` and ``received`` times seen; empty before any change."""
        prev_max_times = self._batches.latest() or {}
        batch_max_times = changes.agg(
            F.max(F.unix_micros("changed_at")).alias("changed"),
            F.max(F.unix_micros("received_at")).alias("received"),
        ).first()
        if batch_max_times.changed is None:
            return prev_max_times
        return {
            name: max(ts, prev_max_times.get(name, ts))
            for name, ts in batch_max_times.asDict().items()
        }

    def _alert(self, table: str, version: int, orders: DataFrame) -> None:
        alerts = orders.select(
            "change_id", "order_id", "store_id", _deadline().alias("deadline")
        )
        self._append(table, alerts, version)


def _deadline() -> Column:
    return add_duration("changed_at", PENDING_TIMEOUT)


def _is_overdue(now_micros: int) -> Column:
    return F.unix_micros(_deadline()) < now_micros - to_micros(ALLOWED_DELAY)


def _is_alert_deferred(max_times: dict[str, int]) -> Column:
    return (F.col("state") == "pending") & _is_overdue(max_times["changed"])


def _find_unsettled_orders(
    pending_orders: DataFrame, terminal_events: DataFrame
) -> DataFrame:
    """Return the pending orders with no terminal event between their event time and deadline.

    Slots are as long as the timeout, so that interval covers the end of one slot and the start of
    the next. Only the last terminal event in the order's slot and the first in the next slot need
    to be checked, regardless of the number of changes.
    """
    event_time = F.col("changed_at")
    slot = time_bucket("changed_at", PENDING_TIMEOUT)
    slot_offset = F.col("back")
    terminal_times = (
        terminal_events.withColumn("back", F.explode(F.lit([0, 1])))
        .groupBy(
            F.struct("order_id", (slot - slot_offset).alias("slot")).alias("place")
        )
        .agg(
            F.max(F.when(slot_offset == 0, event_time)).alias("last_here"),
            F.min(F.when(slot_offset == 1, event_time)).alias("first_next"),
        )
    )
    keyed_orders = pending_orders.withColumn(
        "place", F.struct("order_id", slot.alias("slot"))
    )
    is_settled = (F.col("last_here") >= event_time) | (
        F.col("first_next") <= _deadline()
    )
    return lookup_join(keyed_orders, terminal_times, "place").filter(
        ~is_settled.eqNullSafe(True)
    )
