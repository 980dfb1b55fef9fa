"""Freshness metrics for the change feeds: late, duplicate and out-of-order arrivals."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import to_micros, to_utc_date
from tillhouse.operators.cleaning import deduplicate_with_counts
from tillhouse.operators.frames import union_all
from tillhouse.operators.running import (
    RunningAggregate,
    with_running_aggregates,
    with_range_buckets,
)
from tillhouse.schema import FEEDS, get_id_column

# A change that takes longer than this to arrive is late.
ALLOWED_DELAY = timedelta(hours=24)


def delay_micros() -> Column:
    """Return the ingestion delay from ``changed_at`` to ``received_at``, in microseconds."""
    return F.unix_micros("received_at") - F.unix_micros("changed_at")


def is_late() -> Column:
    """Return whether a change's ingestion delay exceeds ``ALLOWED_DELAY``."""
    return delay_micros() > to_micros(ALLOWED_DELAY)


def feed_freshness(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row counts, change counts and delay metrics per feed and UTC arrival date.

    ``feeds`` is keyed by source name. A change is out of order (``n_overtaken``) if a later change
    to the same id arrived before it. Checking only the earliest arrival among the id's later
    changes avoids a pairwise comparison.
    """
    all_changes = union_all(
        feed.select(
            F.lit(FEEDS[source]).alias("feed"),
            F.col(get_id_column(source)).alias("row_id"),
            *("change_id", "changed_at", "received_at"),
        )
        for source, feed in feeds.items()
    )
    keys = ["feed", "row_id"]
    order_by = ["changed_at", "received_at"]
    unique_changes = with_running_aggregates(
        with_range_buckets(
            deduplicate_with_counts(all_changes), *keys, *order_by, "change_id"
        ),
        keys=keys,
        order=order_by,
        slot=F.col("stretch"),
        successor_arrived=RunningAggregate(F.min, F.col("received_at"), later=True),
    )
    is_out_of_order = F.col("row_id").isNotNull() & (
        F.col("successor_arrived") < F.col("received_at")
    )
    return unique_changes.groupBy(
        "feed", to_utc_date("received_at").alias("received_date")
    ).agg(
        F.sum("n_copies").alias("n_rows"),
        F.count("*").alias("n_changes"),
        F.count_if(is_late()).alias("n_late"),
        F.count_if(is_out_of_order).alias("n_overtaken"),
        (F.max(delay_micros()) / 1_000_000).alias("max_delay_seconds"),
    )
