"""Persistent storage for deliveries: landed tables and quarantined lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import storage
from tillhouse.functions.text import inferred_type, named, respelled
from tillhouse.operators.frames import sum_or_zero, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import split_if_large
from tillhouse.sources.deliveries import (
    REJECTS_SCHEMA,
    TABLE_KEYS,
    Deliveries,
    unpack_values,
)

_LANDED_SCHEMA = (
    "columns array<string>, types array<string>, values array<string>, n_copies bigint,"
    " delivery_no int, source_name string"
)


class LandingZone:
    """A directory partitioned by delivery. Reloading a delivery overwrites only its partition.

    Dynamic partition overwrite only replaces partitions that receive rows, so each partition also
    has a header row. This prevents stale rows from remaining when a reloaded delivery is empty.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._landed = f"{root}/landed"
        self._quarantine = f"{root}/quarantine"

    def land(self, deliveries: Deliveries, infer: bool = False) -> None:
        """Write one landed table per delivery and source, with a header row listing its columns.

        With ``infer``, the header also lists the inferred types and number formats are normalized.
        """
        headers = deliveries.schemas().select(*TABLE_KEYS, "columns")
        rows = deliveries.landed_rows()
        dfs = _with_inferred_types(headers, rows) if infer else [headers, rows]
        if storage.exists(self._spark, self._landed):
            existing_headers = self._headings().join(
                headers, "delivery_no", "left_semi"
            )
            dfs.append(
                existing_headers.join(headers, TABLE_KEYS, "left_anti").select(
                    *TABLE_KEYS
                )
            )
        _overwrite_partitions(union_all(dfs), self._landed, TABLE_KEYS)

    def table(self, delivery_no: int, source: str) -> DataFrame | None:
        """Return a landed table with its own schema, or ``None`` if it was not delivered."""
        partition_filter = (F.col("delivery_no") == delivery_no) & (
            F.col("source_name") == source
        )
        header = self._headings().filter(partition_filter).first()
        if header is None:
            return None
        raw_df = (
            self._rows().filter(partition_filter).select(*unpack_values(header.columns))
        )
        types = zip(header.columns, header.types or ())
        return raw_df.withColumns(
            {name: named(name).cast(dtype) for name, dtype in types}
        )

    def column_counts(self) -> DataFrame:
        """Count lines read, rows landed, nulls and distinct non-null values per stored column."""
        column_keys = [*TABLE_KEYS, "place"]
        cells = self._cells()
        counts = cells.groupBy(*column_keys).agg(
            sum_or_zero("n_copies").alias("n_read"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("text").isNull()).alias("n_null"),
            F.count_distinct("text").alias("n_distinct"),
        )
        metrics = ["n_read", "n_rows", "n_null", "n_distinct"]
        exploded_columns = F.posexplode("columns").alias("place", "column_name")
        names = self._headings().select(*TABLE_KEYS, exploded_columns)
        return (
            names.join(counts, column_keys, "left")
            .select(*TABLE_KEYS, "column_name", *metrics)
            .fillna(0)
        )

    def typed_profile(self) -> DataFrame:
        """Profile each stored column: inferred type, row/null/distinct counts and numeric range."""
        cells = self._cells()
        numeric_value = F.when(
            F.col("text").rlike(r"\A-?[0-9.]+(E-[0-9]+)?\z"), F.col("text")
        )
        numeric_value = numeric_value.try_cast("double")
        stats = cells.groupBy(*TABLE_KEYS, "place").agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("text").isNull()).alias("n_null"),
            F.count_distinct("text").alias("n_distinct"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
        exploded_columns = F.posexplode("columns").alias("place", "column_name")
        names = self._headings().select(*TABLE_KEYS, "types", exploded_columns)
        dtype = F.coalesce(F.get("types", "place"), F.lit("string"))
        return names.join(stats, [*TABLE_KEYS, "place"], "left").select(
            *(*TABLE_KEYS, "column_name", dtype.alias("inferred_type")),
            *(
                F.zeroifnull(count).alias(count)
                for count in ("n_rows", "n_null", "n_distinct")
            ),
            *(
                F.when(dtype != "string", F.col(c)).alias(c)
                for c in ("min_value", "max_value")
            ),
        )

    def quarantine(self, deliveries: Deliveries) -> None:
        """Quarantine each delivery's malformed lines so that the sender can fix them."""
        headers = deliveries.files.select("delivery_no").distinct()
        lines = union_all([deliveries.rejects(), headers])
        _overwrite_partitions(lines, self._quarantine, ["delivery_no"])

    def rejects(self) -> DataFrame:
        """Return the quarantined lines with their file name and reject reason."""
        stored = self._spark.read.schema(REJECTS_SCHEMA).parquet(self._quarantine)
        lines = stored.filter(F.col("line_id").isNotNull())
        return lines.select("line_id", *TABLE_KEYS, "file_name", "reason", "line_text")

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_LANDED_SCHEMA).parquet(self._landed)

    def _headings(self) -> DataFrame:
        return self._stored().filter(
            F.col("n_copies").isNull() & F.col("columns").isNotNull()
        )

    def _rows(self) -> DataFrame:
        return self._stored().filter(F.col("n_copies").isNotNull())

    def _cells(self) -> DataFrame:
        """Explode rows into cells. Partitioning by row avoids skew from frequent cell values."""
        rows = split_if_large(self._rows(), *TABLE_KEYS, "values")
        return rows.select(
            *TABLE_KEYS, "n_copies", F.posexplode("values").alias("place", "text")
        )


def _with_inferred_types(headers: DataFrame, rows: DataFrame) -> list[DataFrame]:
    """Return the headers with inferred ``types``, and the rows deduplicated after normalization."""
    rows = storage.materialize(rows).withColumn("table", F.struct(*TABLE_KEYS))
    cells = rows.select("table", F.posexplode("values").alias("place", "text"))
    column_types = cells.groupBy("table", "place").agg(
        inferred_type(F.col("text")).alias("type")
    )
    ordered_types = F.sort_array(F.collect_list(F.struct("place", "type")))["type"]
    types = storage.materialize(
        column_types.groupBy("table").agg(ordered_types.alias("types"))
    )
    normalized = (
        lookup_join(rows, types, "table", "inner")
        .groupBy(*TABLE_KEYS, F.zip_with("values", "types", respelled).alias("values"))
        .agg(F.sum("n_copies").alias("n_copies"))
    )
    return [
        headers.join(types.select("table.*", "types"), TABLE_KEYS, "left"),
        normalized,
    ]


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_cols)
