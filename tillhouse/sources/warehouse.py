"""A directory of Parquet tables and views, registered by name in the Spark catalog."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.text import quote_identifier
from tillhouse.session import run_concurrently
from tillhouse.storage import CommitLog, qualify_path, exists, create_scratch_dir

log = logging.getLogger(__name__)


class Warehouse:
    """Tables and views named ``layer.relation``, such as ``staging.orders``.

    Each layer maps to the catalog database ``<name>_<layer>``. Overwriting Parquet in place is not
    atomic, so each table has blue/green directories: new data is written to the inactive one, and
    a single commit then switches all tables in that write. Opening the warehouse restores the
    catalog from the commit log, so it persists across sessions with or without a metastore.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "shop"):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.name = name
        self._journal = CommitLog(spark, f"{self.root}/_published")
        self._layers: set[str] = set()
        self._session_views: set[str] = set()
        self._tables: dict[str, dict] = {}
        self._views: dict[str, dict] = {}
        self.reopen()

    def reopen(self) -> None:
        """Refresh from the commit log to pick up changes published by other applications."""
        latest_commit = self._journal.latest()
        if latest_commit:
            self._register(**latest_commit)

    def sql_name(self, relation: str) -> str:
        """Return the relation's Spark SQL identifier."""
        layer, table = relation.split(".", 1)
        if relation in self._session_views:
            return quote_identifier(f"{self.name}_{table}")
        return f"{self._database(layer)}.{quote_identifier(table)}"

    def exists(self, relation: str) -> bool:
        """Return whether a table or view with this name is published."""
        return relation in {*self._tables, *self._views, *self._session_views}

    def tables(self) -> list[str]:
        """Return the names of all published tables."""
        return list(self._tables)

    def table(self, relation: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.sql_name(relation))

    def find(self, relation: str) -> DataFrame | None:
        """Like :meth:`table`, but return ``None`` for a missing relation or an invalid view."""
        try:
            return self.table(relation) if self.exists(relation) else None
        except AnalysisException as error:
            log.warning("%s cannot be read: %s", relation, error.getCondition())
            return None

    def pinned(self, relation: str) -> DataFrame:
        """Read a table's current snapshot by path. It stays valid through one table replacement."""
        entry = self._tables[relation]
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        return reader.parquet(self._folder(relation, entry["colour"]))

    def origin(self, relation: str) -> int | str | None:
        """Return the origin of the table's last load, as passed to :meth:`replace`."""
        return self._tables.get(relation, {}).get("origin")

    def written_together(self, *relations: str) -> bool:
        """Return whether all the tables exist and were written by the same :meth:`replace` call."""
        timestamps = {
            self._tables.get(relation, {}).get("written_at") for relation in relations
        }
        return len(timestamps) == 1 and None not in timestamps

    def replace(
        self, tables: Mapping[str, DataFrame], origin: int | str | None = None
    ) -> dict[str, int]:
        """Atomically overwrite all the given tables and return the row count written to each.

        The new data may be derived from the tables being replaced.
        """
        self.reopen()
        written = run_concurrently(
            self.spark, lambda name: self._write(name, tables[name]), tables
        )
        load_metadata = {"origin": origin, "written_at": datetime.now(UTC).isoformat()}
        entries = {name: entry | load_metadata for name, entry in written.items()}
        self._publish(self._tables | entries, self._views)
        return {name: entry["rows"] for name, entry in entries.items()}

    def drop_table(self, relation: str) -> None:
        """Drop a table if it exists. File cleanup is left to the storage retention policy."""
        self.reopen()
        remaining = {
            name: entry for name, entry in self._tables.items() if name != relation
        }
        self._publish(remaining, self._views)

    def empty_old_versions(self) -> None:
        """Truncate the inactive directories of both current and dropped tables."""
        self.reopen()
        commits = map(self._journal.read, range(len(self._journal)))
        inactive_paths = [
            self._folder(relation, colour)
            for relation in {
                relation for commit in commits for relation in commit["tables"]
            }
            for colour in ("blue", "green")
            if colour != self._tables.get(relation, {}).get("colour")
        ]
        empty_df = self.spark.range(0)
        stale_paths = [path for path in inactive_paths if exists(self.spark, path)]
        run_concurrently(
            self.spark,
            lambda path: empty_df.write.parquet(path, "overwrite"),
            stale_paths,
        )

    def define_view(
        self, view: str, table: str, columns: Mapping[str, str] | None = None
    ) -> None:
        """Define a persistent view over a table, optionally selecting and renaming ``columns``."""
        self.reopen()
        entry = {"table": table, "columns": dict(columns or {})}
        missing_cols = entry["columns"].keys() - set(self.table(table).columns)
        if missing_cols:
            raise ValueError(f"{table} has no column {', '.join(sorted(missing_cols))}")
        self._publish(self._tables, self._views | {view: entry})

    def define_query_views(
        self, queries: Mapping[str, str], inputs: Mapping[str, str]
    ) -> None:
        """Define persistent SQL views, where ``{name}`` refers to the relation ``inputs[name]``.

        The views always reflect the current contents of their inputs.
        """
        self.reopen()
        entries = {
            view: {"query": sql, "inputs": dict(inputs)}
            for view, sql in queries.items()
        }
        self._publish(self._tables, self._views | entries)

    def define_session_view(self, view: str, df: DataFrame) -> None:
        """Register a temporary view. It is dropped when any table changes, as it may be stale."""
        self._session_views.add(view)
        df.createOrReplaceTempView(self.sql_name(view))

    def _database(self, layer: str) -> str:
        return quote_identifier(f"{self.name}_{layer}")

    def _folder(self, relation: str, colour: str) -> str:
        return f"{self.root}/{relation.replace('.', '/', 1)}/{colour}"

    def _write(self, relation: str, df: DataFrame) -> dict:
        inactive = (
            "green"
            if self._tables.get(relation, {}).get("colour") == "blue"
            else "blue"
        )
        observation = Observation()
        observed_df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        observed_df.write.mode("overwrite").parquet(self._folder(relation, inactive))
        return {
            "colour": inactive,
            "schema": df.schema.jsonValue(),
            "rows": observation.get["rows"],
        }

    def _publish(self, tables: dict, views: dict) -> None:
        if (tables, views) != (self._tables, self._views):
            self._journal.append({"tables": tables, "views": views})
            self._register(tables, views)

    def _register(self, tables: dict, views: dict) -> None:
        """Sync the catalog with a commit log record."""
        if tables != self._tables:
            for relation in self._session_views:
                self.spark.sql(f"DROP VIEW IF EXISTS {self.sql_name(relation)}")
            self._session_views.clear()
        for relation in self._tables.keys() - tables.keys():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(relation)}")
        schema_changed = set()
        for relation, entry in tables.items():
            previous_entry = self._tables.get(relation, {})
            if entry != previous_entry:
                self._register_table(relation, entry)
            if entry["schema"] != previous_entry.get("schema"):
                schema_changed.add(relation)
        for relation, entry in views.items():
            inputs = entry["inputs"].values() if "query" in entry else [entry["table"]]
            if entry != self._views.get(relation) or schema_changed.intersection(
                inputs
            ):
                self._register_view(relation, entry)
                schema_changed.add(relation)
        self._tables, self._views = tables, views

    def _register_table(self, relation: str, entry: dict) -> None:
        """Register a table. For an unchanged schema, only update its location to avoid downtime."""
        self._create_layer(relation)
        name = self.sql_name(relation)
        folder = self._folder(relation, entry["colour"])
        schema = StructType.fromJson(entry["schema"]).toNullable()
        if (
            self.spark.catalog.tableExists(name)
            and self.spark.table(name).schema == schema
        ):
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION :folder", args={"folder": folder}
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.createTable(
                name, path=folder, source="parquet", schema=schema
            )

    def _register_view(self, relation: str, entry: dict) -> None:
        """Register a view. If it no longer resolves, skip it and let the checks report it."""
        self._create_layer(relation)
        name = self.sql_name(relation)
        query = self._view_query(entry)
        try:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} WITH SCHEMA EVOLUTION AS {query}"
            )
        except AnalysisException as error:
            log.warning("%s cannot be published: %s", relation, error.getCondition())

    def _view_query(self, entry: dict) -> str:
        if "query" in entry:
            query = entry["query"]
            for name, relation in entry["inputs"].items():
                query = query.replace(f"{{{name}}}", self.sql_name(relation))
            return query
        select_exprs = [
            f"{quote_identifier(old)} AS {quote_identifier(new)}"
            for old, new in entry["columns"].items()
        ]
        return f"SELECT {', '.join(select_exprs) or '*'} FROM {self.sql_name(entry['table'])}"

    def _create_layer(self, relation: str) -> None:
        """Create the layer's database. Its location stays empty, so dropping it deletes no data."""
        layer = relation.split(".", 1)[0]
        if layer not in self._layers:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._database(layer)} LOCATION :folder",
                args={"folder": f"{self.root}/_databases/{layer}"},
            )
            self._layers.add(layer)


@contextmanager
def temporary_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty warehouse in a scratch directory.

    Its catalog entries are dropped on exit, but DataFrames already read from it remain usable.
    """
    name = f"scratch_{uuid.uuid4().hex}"
    try:
        yield Warehouse(spark, create_scratch_dir(spark, "warehouse"), name)
    finally:
        for view in spark.sql(f"SHOW VIEWS LIKE '{name}_*'").collect():
            spark.catalog.dropTempView(view.viewName)
        for (database,) in spark.sql(f"SHOW DATABASES LIKE '{name}_*'").collect():
            spark.sql(f"DROP DATABASE {database} CASCADE")


def round_trip_table(relation: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in a temporary warehouse and read it back by name."""
    with temporary_warehouse(df.sparkSession) as warehouse:
        warehouse.replace({relation: df})
        return warehouse.table(relation)
