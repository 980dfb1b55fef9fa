"""Split change feeds into batches and apply each batch to a job's tables exactly once."""

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import month_start, to_utc_date
from tillhouse.operators.frames import union_all
from tillhouse.storage import CommitLog, scratch_scope

log = logging.getLogger(__name__)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class BatchLog:
    """Commit log of applied batches, which also assigns version numbers to a job's tables.

    A batch is committed only after all its writes finish. If a job fails before the commit, readers
    see no partial changes, and the job rewrites the same version when it resumes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._journal = CommitLog(spark, f"{root}/_batches")
        self._names: list[str] = []

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first batch."""
        return len(self._journal) - 1

    @property
    def applied(self) -> list[str]:
        """The names of the applied batches, oldest first."""
        for version in range(len(self._names), len(self._journal)):
            self._names.append(self._journal.read(version)["batch"])
        return self._names

    def apply_once(self, batch_name: str, write_fn: Callable[[int], object]) -> bool:
        """Write the next version with ``write_fn`` and commit. Return False if already applied."""
        if batch_name in self.applied:
            log.info("batch %s is already applied", batch_name)
            return False
        with scratch_scope(self._spark):
            write_fn(self.version + 1)
        self._journal.append({"batch": batch_name})
        return True


def split_by_arrival_time(
    feeds: Mapping[str, DataFrame], num_batches: int
) -> dict[str, dict[str, DataFrame]]:
    """Split feeds into up to ``num_batches`` equal ``received_at`` intervals, named by bounds."""
    arrival_micros = F.unix_micros("received_at").alias("at")
    arrivals = union_all(feed.select(arrival_micros) for feed in feeds.values())
    batches = {}
    for start, end in split_range(
        *arrivals.agg(F.min("at"), F.max("at")).first(), num_batches
    ):
        start_ts, end_ts = (
            _EPOCH + timedelta(microseconds=bound) for bound in (start, end)
        )
        name = f"{start_ts.isoformat()}/{end_ts.isoformat()}"
        batches[name] = {
            source: _filter_received_between(feed, start_ts, end_ts)
            for source, feed in feeds.items()
        }
    return batches


def split_by_arrival_month(feed: DataFrame) -> dict[date, DataFrame]:
    """Split a feed into one batch per UTC month in which changes arrived, oldest first."""
    months = feed.select(month_start(to_utc_date("received_at"))).distinct().collect()
    batches = {}
    for (month,) in sorted(months):
        start_ts = datetime(month.year, month.month, 1, tzinfo=UTC)
        batches[month] = _filter_received_between(
            feed, start_ts, (start_ts + timedelta(days=31)).replace(day=1)
        )
    return batches


def split_range(
    first: int | None, last: int | None, num_splits: int
) -> list[tuple[int, int]]:
    """Split the inclusive range [first, last] into up to ``num_splits`` half-open intervals."""
    if first is None:
        return []
    bounds = {
        first + (last + 1 - first) * index // num_splits
        for index in range(num_splits + 1)
    }
    return list(pairwise(sorted(bounds)))


def _filter_received_between(
    feed: DataFrame, start_ts: datetime, end_ts: datetime
) -> DataFrame:
    return feed.filter(
        (F.col("received_at") >= start_ts) & (F.col("received_at") < end_ts)
    )
