"""Streaming ingestion of a source's CSV lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.schema import SOURCES
from tillhouse.sources import raw_csv
from tillhouse.sources.deliveries import REJECTS_SCHEMA, Deliveries
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.repeats import deduplicate_stream


class LandingStream(StreamJob):
    """Appends rows deduplicated per delivery and quarantines malformed lines.

    ``files`` is a static lookup table of headers. Duplicates can arrive arbitrarily late, so the
    deduplication state never expires; it is kept in the state store, on the executors' disks.
    """

    schemas = (raw_csv.LINES_SCHEMA,)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        files: DataFrame,
        source: str = "order_items",
        **options,
    ):
        super().__init__(spark, root, **options)
        self._files = files.filter(F.col("source_name") == source)
        self._columns = list(SOURCES[source])
        self._quarantine = f"{root}/quarantine"

    def start(self, lines: DataFrame) -> list[StreamingQuery]:
        rows = raw_csv.read_columns(
            self._files, lines, self._columns, labels=["delivery_no"]
        )
        rejects_writer = (
            Deliveries(self._files, lines).rejects().writeStream.format("parquet")
        )
        return [
            self._start_batches(
                deduplicate_stream(rows), partial(self._append, "landed"), "update"
            ),
            self._start(rejects_writer.option("path", self._quarantine), "quarantine"),
        ]

    def result(self) -> DataFrame:
        columns_ddl = ", ".join(f"{name} string" for name in self._columns)
        return self._appended("landed", f"delivery_no int, {columns_ddl}")

    def rejects(self) -> DataFrame:
        """Return the quarantined lines with their file name and reject reason."""
        return self.spark.read.schema(REJECTS_SCHEMA).parquet(self._quarantine)
