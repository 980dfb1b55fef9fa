"""Base class for streaming jobs: storage layout, checkpoints and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.incremental.versioned import IdRangePartitioning, KeyedTable
from tillhouse.session import create_local_df
from tillhouse.storage import CommitLog, scratch_scope

AVAILABLE_NOW = {"availableNow": True}

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(spark: SparkSession, input_dir: str, schema: str) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    return spark.readStream.schema(schema).parquet(input_dir)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under one root directory.

    A new job with the same root resumes from the existing checkpoints. ``trigger`` holds keyword
    arguments for ``DataStreamWriter.trigger``; by default a run processes all available data and
    stops. ``ranges`` defines how the job's large tables are partitioned.
    """

    # The schema of each input stream passed to ``start``.
    schemas: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        trigger: Mapping = AVAILABLE_NOW,
        ranges: IdRangePartitioning = IdRangePartitioning(),
    ):
        self.spark = spark
        self.root = root
        self._trigger = trigger
        self._ranges = ranges
        self._batches = CommitLog(spark, f"{root}/_batches")

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries on the input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def finish(self) -> None:
        """Finalize the job after its input streams have ended permanently. No-op by default."""

    @property
    def version(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        return len(self._batches) - 1

    def _start_batches(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], dict | None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Run ``write_batch`` on each micro-batch, using the batch ID as the table version.

        Spark retries a batch if the query stopped before checkpointing it. If that version is
        already committed, the write is skipped. Otherwise it is not yet visible and is rebuilt
        from the previous version. The return value of ``write_batch`` is stored in the commit log.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                batch_df.count()
                if batch_id > self.version:
                    with scratch_scope(self.spark):
                        self._batches.append(write_batch(batch_df, batch_id) or {})
            finally:
                batch_df.unpersist()

        return self._start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch), "batches"
        )

    def _start_once_each(
        self,
        changes: DataFrame,
        write_batch: Callable[[DataFrame, int], dict | None],
        key_schema: str = "change_id bigint",
    ) -> StreamingQuery:
        """Like :meth:`_start_batches`, but deduplicate changes within and across micro-batches.

        Previously seen IDs are partitioned by range, and a batch reads only the ranges it touches.
        There is no watermark, so late files are processed in full and duplicates are detected at
        any age. ``key_schema`` declares the deduplication key columns, with the ID first.
        """
        seen_keys = self._keyed_table(
            "seen", key_schema, *StructType.fromDDL(key_schema).names
        )
        return self._start_batches(
            changes,
            lambda batch_df, batch_id: write_batch(
                seen_keys.add_unseen(batch_id, batch_df.distinct()), batch_id
            ),
        )

    def _keyed_table(self, table: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{table}", schema, keys, self._ranges
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query, applying streaming defaults for any configs the session has not set.

        RocksDB keeps state on disk, so it can exceed memory. The state partition count is fixed for
        the life of a checkpoint, so it is sized to the cluster's cores. No-data micro-batches are
        disabled because no job relies on a watermark to emit rows. A query copies the session
        config when it starts, so the defaults can be unset afterwards.
        """
        default_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            ),
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        unset_keys = [
            key for key in default_conf if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, default_conf[key])
        try:
            checkpoint = f"{self.root}/_checkpoints/{name}"
            return writer.trigger(**self._trigger).start(checkpointLocation=checkpoint)
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def _append(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows to its partition of an append-only table."""
        df.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch_id}")

    def _appended(self, table: str, schema: str) -> DataFrame:
        """Read the rows of all committed batches from an append-only table."""
        version = self.version
        if version < 0:
            return create_local_df(self.spark, [], schema)
        df = self.spark.read.schema(f"{schema}, batch bigint").parquet(
            f"{self.root}/{table}"
        )
        return df.filter(F.col("batch") <= version).drop("batch")
