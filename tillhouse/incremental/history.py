"""SCD Type 2 history of each customer's country and segment, which a full reload would lose."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental.batches import BatchLog
from tillhouse.incremental.versioned import IdRangePartitioning, KeyedTable
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_range_buckets,
)
from tillhouse.schema import DELETE, INSERT, feed_schema

_FEED_SCHEMA = feed_schema("customers")
_HISTORY_SCHEMA = (
    "customer_id bigint, version int, country string, segment string,"
    " valid_from timestamp, valid_to timestamp, is_current boolean"
)


def _scan_customer_changes(
    changes: DataFrame, order_by: list[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates per customer, using the ``stretch`` range buckets to handle skew."""
    return with_running_aggregates(
        changes, ["customer_id"], order_by, F.col("stretch"), **aggregates
    )


def customer_versions(changes: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per validity interval of a customer's country and segment.

    For changes with the same timestamp, only the highest ``change_id`` is kept. An update that
    leaves both attributes unchanged does not create a version, and a delete closes the open one.
    """
    is_upsert = F.col("op") != DELETE
    state = F.when(is_upsert, F.struct("country", "segment")).alias("state")
    keyed_changes = changes.filter(F.col("customer_id").isNotNull())
    dedup_keys = ["customer_id", "changed_at"]
    deduplicated = top_n_per_group(keyed_changes, dedup_keys, [F.desc("change_id")], 1)
    with_previous = _scan_customer_changes(
        with_range_buckets(deduplicated.select(*dedup_keys, state), *dedup_keys),
        ["changed_at"],
        previous=RunningAggregate(F.max, F.struct("changed_at", "state")),
    )
    transitions = _scan_customer_changes(
        with_previous.filter(~F.col("state").eqNullSafe(F.col("previous.state"))).drop(
            "previous"
        ),
        ["changed_at"],
        n_earlier=RunningAggregate(F.sum, F.col("state").isNotNull().cast("bigint")),
        valid_to=RunningAggregate(F.min, F.col("changed_at"), later=True),
    )
    return transitions.filter(F.col("state").isNotNull()).select(
        "customer_id",
        (F.zeroifnull("n_earlier") + 1).cast("int").alias("version"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


class CustomerHistoryJob:
    """Maintains :func:`customer_versions` incrementally. Reuse the same root directory to resume.

    A late-arriving change can split or merge earlier versions, so the job retains every change and
    recomputes the history of each customer in a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partitioning: IdRangePartitioning = IdRangePartitioning(),
    ):
        self.log = BatchLog(spark, root)
        keys = ["customer_id", "change_id"]
        self._changes = KeyedTable(
            spark, f"{root}/changes", _FEED_SCHEMA, keys, partitioning
        )
        self._history = KeyedTable(
            spark, f"{root}/history", _HISTORY_SCHEMA, keys[:1], partitioning
        )

    def apply(self, batch_name: str, changes: DataFrame) -> bool:
        """Apply a batch of customer changes. Return False if already applied."""

        def write_version(version: int) -> None:
            new_changes = self._changes.add_unseen(
                version, changes.dropna(subset="customer_id").distinct()
            )
            affected_ids = new_changes.select("customer_id")
            rebuilt_history = customer_versions(
                self._changes.matching(version, affected_ids)
            )
            self._history.replace(version, affected_ids, rebuilt_history)

        return self.log.apply_once(batch_name, write_version)

    def history(self) -> DataFrame:
        """Return the customer history as of the latest committed batch."""
        return self._history.read(self.log.version)


def orders_with_customer_as_of(
    order_feed: DataFrame, customer_feed: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich each new order with its customer's country and segment as of the order time.

    ``origin`` records the source of the attributes: ``feed``, or ``extract`` if the feed had no
    change yet. They are null for a ``deleted`` or ``unknown`` customer. The as-of join unions
    orders and customer states into one timeline, so an order never matches more than one state.
    """
    attributes = [
        F.col(name).alias(f"customer_{name}") for name in ("country", "segment")
    ]
    initial_states = top_n_per_group(
        customers,
        ["customer_id"],
        [F.asc_nulls_last("country"), F.asc_nulls_last("segment")],
        1,
    )
    is_delete = F.col("op") == DELETE
    states = union_all(
        [
            customer_feed.filter(~is_delete).withColumn("origin", F.lit("feed")),
            customer_feed.filter(is_delete)
            .drop("country", "segment")
            .withColumn("origin", F.lit("deleted")),
            initial_states.withColumn("origin", F.lit("extract")),
        ]
    ).dropna(subset="customer_id")
    state = F.struct("changed_at", "change_id", *attributes, "origin").alias("state")
    order_inserts = order_feed.filter(F.col("op") == INSERT)
    orders = order_inserts.select(
        "change_id", "order_id", "customer_id", "changed_at"
    ).distinct()

    # Extract rows have a null changed_at and states a null change_id; both rely on nulls-first order.
    events = union_all(
        [orders, states.select("customer_id", "changed_at", state).distinct()]
    )
    order_by = ["changed_at", "change_id"]
    timeline = _scan_customer_changes(
        with_range_buckets(events, "customer_id", *order_by, "state.change_id"),
        order_by,
        known=RunningAggregate(F.max, F.col("state")),
    )
    return timeline.filter(F.col("state").isNull()).select(
        *("change_id", "order_id", "customer_id"),
        F.col("changed_at").alias("placed_at"),
        *("known.customer_country", "known.customer_segment"),
        F.coalesce("known.origin", F.lit("unknown")).alias("origin"),
    )
