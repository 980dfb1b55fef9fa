"""Broadcast and repartitioning decisions based on Spark's size estimates."""

from pyspark.sql import DataFrame

from tillhouse.functions.text import named
from tillhouse.storage import materialize

# Typical size of a Parquet row group, the smallest unit that a task reads.
ROW_GROUP_BYTES = 128 * 2**20

# Maximum bytes of hash aggregation memory used per byte of Parquet input.
MEMORY_PER_FILE_BYTE = 64

# Above this count, the overhead of tracking partitions outweighs the spills avoided.
MAX_PARTITIONS = 2**14


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, an overestimate for a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_largest_scan_bytes(df: DataFrame) -> int:
    """Return the size of the largest file scan in the physical plan, or 0 if there is none."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = map(leaves.apply, range(leaves.size()))
    file_scans = (
        scan
        for scan in scans
        if scan.getClass().getSimpleName() == "FileSourceScanExec"
    )
    return max(
        (scan.selectedPartitions().totalFileSize() for scan in file_scans), default=0
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def materialize_for_broadcast(df: DataFrame) -> DataFrame:
    """Materialize a small subset of a large table if its size estimate prevents a broadcast."""
    return df if fits_broadcast(df) else materialize(df)


def repartition_if_small(df: DataFrame, by: str) -> DataFrame:
    """Repartition a single-split input across all cores before expensive per-row work.

    A larger input already has many splits and is not shuffled.
    """
    if estimate_size_bytes(df) > ROW_GROUP_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, by)


def is_large(df: DataFrame) -> bool:
    """Return whether aggregating with bounded memory per task needs more tasks than cores."""
    return _estimate_task_count(df) > df.sparkSession.sparkContext.defaultParallelism


def split_if_large(df: DataFrame, *by: str) -> DataFrame:
    """Repartition a large input on ``by`` (default: all columns) in proportion to its size.

    Use this before a high-cardinality aggregation. Otherwise Spark holds an entire split or shuffle
    partition in a hash table, at many times its compressed size. Rows with equal values in these
    columns go to the same task, so the columns should be nearly unique.
    """
    return (
        df.repartition(_estimate_task_count(df), *map(named, by or df.columns))
        if is_large(df)
        else df
    )


def _estimate_task_count(df: DataFrame) -> int:
    max_partition_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return min(
        get_largest_scan_bytes(df) * MEMORY_PER_FILE_BYTE // max_partition_bytes,
        MAX_PARTITIONS,
    )
