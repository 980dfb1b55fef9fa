"""Run the staging data quality checks for order lines on their streaming change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import to_utc_date
from tillhouse.incremental.source_table import live
from tillhouse.incremental.versioned import VersionedTable
from tillhouse.operators.frames import union_all
from tillhouse.quality.evaluation import CheckEvaluator, apply_limits
from tillhouse.quality.measures import pack_measures
from tillhouse.quality.suites import STAGING_SUITE
from tillhouse.schema import SOURCES, feed_schema
from tillhouse.streaming.job import StreamJob

_MONITORED_TABLE = "stg_order_items"
_RESULTS_SCHEMA = (
    "day date, kind string, column_name string, n_rows bigint, observed double, status string,"
    " measure string"
)


class QualityMonitor(StreamJob):
    """Maintains one result per check and UTC arrival date. Failed checks do not stop the stream."""

    schemas = (feed_schema("order_items"),)

    def __init__(self, spark: SparkSession, root: str, **options):
        super().__init__(spark, root, **options)
        self._results = VersionedTable(spark, f"{root}/results", _RESULTS_SCHEMA)
        self._checklist = CheckEvaluator(spark)
        self._checklist.add(
            [
                check
                for check in STAGING_SUITE
                if check.table == _MONITORED_TABLE and check.on_column
            ],
            {_MONITORED_TABLE: list(SOURCES["order_items"])},
        )

    def start(self, changes: DataFrame) -> list[StreamingQuery]:
        return [self._start_once_each(live(changes), self._write)]

    def result(self) -> DataFrame:
        return self._results.read(self.version).drop("measure")

    def _write(self, lines: DataFrame, version: int) -> None:
        """Merge batch measures into the stored ones, which works as each is a count or minimum."""
        measures = self._checklist.measures_of(_MONITORED_TABLE)
        daily_measures = lines.groupBy(to_utc_date("received_at").alias("day")).agg(
            F.count("*").alias("n_rows"),
            *(
                measure.over_rows(lines).alias(name)
                for name, measure in measures.items()
            ),
        )
        measure_entries = F.explode("figures").alias("measure", "observed")
        batch_measures = pack_measures(daily_measures, ["day", "n_rows"]).select(
            "day", "n_rows", measure_entries
        )
        merged_measures = (
            union_all([self._results.read(version - 1), batch_measures])
            .groupBy("day", "measure")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.min("observed").alias("least"),
                F.sum("observed").alias("total"),
            )
            .join(self._checklist.rules(), "measure")
        )
        observed_value = F.when(F.col("kind") == "min", F.col("least")).otherwise(
            F.col("total")
        )
        check_results = apply_limits(
            merged_measures.withColumn(
                "figures", F.create_map("measure", observed_value)
            )
        )
        self._results.write(version, check_results)
