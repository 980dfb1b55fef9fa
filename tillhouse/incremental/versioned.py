"""Versioned Parquet tables for incremental batch jobs.

Each table, or each partition of a large table, is double-buffered across two directories (slots).
A batch writes to the inactive slots, so the previous version stays readable and a failed batch is
safe to retry. A table is empty before version 0.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.session import create_local_df
from tillhouse.storage import exists, materialize, read_json, write_json


@dataclass(frozen=True)
class IdRangePartitioning:
    """Partitioning scheme that assigns ranges of ``width`` ids round-robin to the ``partitions``.

    Narrower ranges make small batches cheaper, but large batches write more files. A table's
    partitioning is fixed at its first write.
    """

    width: int = 2**14
    partitions: int = 4096

    def of(self, id_col: str) -> Column:
        """Return the partition number for the id in ``id_col``. Null ids go to partition -1."""
        partition_id = F.pmod(
            F.expr(f"{id_col} div {self.width}"), F.lit(self.partitions)
        )
        return F.coalesce(partition_id, F.lit(-1))


class VersionedTable:
    """A small table that is fully rewritten by every batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def write(self, version: int, rows: DataFrame) -> None:
        """Write ``rows`` as the given version, projected and cast to the table schema."""
        _cast_to_schema(rows, self._schema).write.mode("overwrite").parquet(
            self._path(version)
        )

    def read(self, version: int) -> DataFrame:
        """Read a version of the table. Only the latest two versions are available."""
        return _read_parquet_or_empty(
            self._spark, self._schema, [self._path(version)] if version >= 0 else []
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/slot-{version % 2}"


class KeyedTable:
    """A large table, range-partitioned on its first key column and sorted by its keys.

    A batch reads and rewrites only the partitions containing its keys. Every batch must write
    exactly once, even if it is empty. Key comparisons are null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        partitioning: IdRangePartitioning = IdRangePartitioning(),
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys = list(keys)
        saved_partitioning = read_json(spark, f"{folder}/_ranges.json")
        self._ranges = (
            IdRangePartitioning(**saved_partitioning)
            if saved_partitioning
            else partitioning
        )
        self._partition = self._ranges.of(keys[0])

    def read(self, version: int) -> DataFrame:
        """Read all rows of a version. Only the latest two versions are available."""
        return self._scan(version, self._slots(version))

    def is_empty(self, version: int) -> bool:
        """Return whether the version has no rows, using only metadata."""
        return not self._slots(version)

    def near(self, version: int, keys: DataFrame) -> DataFrame:
        """Read all rows of the partitions that ``keys`` map to, pruning on the first key column."""
        return self._scan(version, self._partitions_of(keys) if version >= 0 else ())

    def matching(self, version: int, keys: DataFrame) -> DataFrame:
        """Semi-join the table to ``keys``, which must include at least the first key column."""
        return self._join(self.near(version, keys), keys, "left_semi")

    def load(self, version: int, rows: DataFrame) -> None:
        """Run the table's initial load. Duplicate keys are allowed."""
        if version != 0:
            raise ValueError(
                "a table can only be loaded before its first batch of changes"
            )
        self._write(version, rows, ())

    def start_empty(self) -> None:
        """Initialize version 0 as an empty table."""
        self._list(0, {})

    def rewrite(
        self, version: int, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that ``keys`` map to by applying ``transform`` to their rows."""
        affected_partitions = self._partitions_of(keys) if version else ()
        self._write(
            version,
            transform(self._scan(version - 1, affected_partitions)),
            affected_partitions,
        )

    def replace(self, version: int, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the rows matching ``keys`` and insert ``rows`` (zero or more per key)."""
        keys = keys.select(*self._keys)
        self.rewrite(
            version,
            keys,
            lambda existing: union_all([self._join(existing, keys, "anti"), rows]),
        )

    def add_unseen(self, version: int, rows: DataFrame) -> DataFrame:
        """Insert and return the rows with new keys. ``rows`` must already be deduplicated."""
        existing_keys = self.near(version - 1, rows).select(*self._keys)
        new_rows = materialize(join_on_keys(rows, existing_keys, "anti"))
        self.rewrite(
            version, new_rows, lambda existing: union_all([existing, new_rows])
        )
        return new_rows

    def _join(self, existing: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        """Semi- or anti-join to ``keys``, pruning them first if they are too large to broadcast.

        Pruning drops keys whose id range has no existing rows, so new ids do not inflate the size
        estimate that determines whether the existing rows are shuffled.
        """
        if not fits_broadcast(keys):
            id_range = F.expr(f"{self._keys[0]} div {self._ranges.width}").alias(
                "_span"
            )
            pruned_keys = join_on_keys(
                keys.select("*", id_range),
                _materialize_distinct(existing.select(id_range)),
                "left_semi",
            )
            keys = _materialize_distinct(pruned_keys.drop("_span"))
        return join_on_keys(existing, keys, how)

    def _partitions_of(self, keys: DataFrame) -> set[int]:
        return {
            partition_id
            for (partition_id,) in keys.select(self._partition).distinct().collect()
        }

    def _scan(self, version: int, partitions: Collection[int]) -> DataFrame:
        slots = self._slots(version)
        paths = [
            f"{self._folder}/_range={p}/_slot={slots[p]}"
            for p in partitions
            if p in slots
        ]
        return _read_parquet_or_empty(self._spark, self._schema, paths)

    def _write(
        self, version: int, rows: DataFrame, replaced_partitions: Collection[int]
    ) -> None:
        prev_slots = self._slots(version - 1)
        observation = Observation()
        inactive_slot = (
            F.col("_range")
            .isin([p for p, slot in prev_slots.items() if slot == 0])
            .cast("int")
        )
        (
            _cast_to_schema(rows, self._schema)
            .withColumn("_range", self._partition)
            .withColumn("_slot", inactive_slot)
            .hint("rebalance", "_range")
            .sortWithinPartitions("_range", "_slot", *self._keys)
            .observe(observation, F.collect_set("_range").alias("filled"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self._folder, mode="overwrite", partitionBy=["_range", "_slot"])
        )
        active_slots = {
            p: slot for p, slot in prev_slots.items() if p not in replaced_partitions
        }
        active_slots |= {
            p: int(prev_slots.get(p) == 0) for p in observation.get["filled"]
        }
        self._list(version, active_slots)

    def _list(self, version: int, slots: dict[int, int]) -> None:
        write_json(self._spark, self._listing(version), slots)
        if version == 0:
            write_json(self._spark, f"{self._folder}/_ranges.json", vars(self._ranges))

    def _slots(self, version: int) -> dict[int, int]:
        """Read the version's manifest, which maps each non-empty partition to its active slot."""
        manifest = (
            read_json(self._spark, self._listing(version)) if version >= 0 else {}
        )
        return {int(partition_id): slot for partition_id, slot in manifest.items()}

    def _listing(self, version: int) -> str:
        return f"{self._folder}/_slots-{version % 2}.json"


class StaticTable(KeyedTable):
    """A keyed table that is loaded at most once and returns the same rows for every version."""

    def _slots(self, version: int) -> dict[int, int]:
        return (
            super()._slots(min(version, 0))
            if exists(self._spark, self._listing(0))
            else {}
        )


def join_on_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on all columns of ``keys``, using a struct for null-safe equality."""
    join_key = F.struct(*keys.columns).alias("_key")
    joined = lookup_join(
        rows.select("*", join_key), keys.select(join_key).distinct(), "_key", how
    )
    return joined.drop("_key")


def _materialize_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate and materialize ``df`` so the optimizer has an accurate size estimate."""
    return materialize(df.distinct())


def _cast_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    cast_exprs = (
        f"CAST({field.name} AS {field.dataType.simpleString()})" for field in fields
    )
    return rows.selectExpr(*cast_exprs).toDF(*fields.names)


def _read_parquet_or_empty(
    spark: SparkSession, schema: str, paths: Sequence[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )
