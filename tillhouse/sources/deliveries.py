"""Numbered deliveries of raw CSV files, each a full extract of the four sources.

A source may span several files with different headers. Its *landed table* is the union by name of
those files' parseable rows, deduplicated, with every column typed as a string.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.errors import IngestError
from tillhouse.operators.cleaning import deduplicate_with_counts, resolve_column_names
from tillhouse.operators.sizing import split_if_large
from tillhouse.schema import SOURCES
from tillhouse.sources import raw_csv
from tillhouse.sources.tables import read_table
from tillhouse.storage import materialize

# Key columns that identify a landed table.
TABLE_KEYS = ["delivery_no", "source_name"]

REJECTS_SCHEMA = (
    "line_id bigint, delivery_no int, source_name string, file_name string, reason string,"
    " line_text string"
)
_REJECT_DETAIL_COLUMNS = ("line_id", "file_name", "reason", "line_text")


def required_columns(source: Column) -> Column:
    """Return a source's required column names, or null for an unknown source."""
    map_args = (
        F.lit(arg) for name, columns in SOURCES.items() for arg in (name, list(columns))
    )
    return F.try_element_at(F.create_map(*map_args), source)


class Deliveries:
    """Raw CSV data from files tagged with ``delivery_no``, ``source_name`` and ``file_name``."""

    def __init__(self, files: DataFrame, lines: DataFrame):
        self.files = raw_csv.with_column_names(files)
        self.lines = lines
        self._stored: DataFrame | None = None

    @classmethod
    def from_archive(cls, spark: SparkSession, data_dir: str) -> "Deliveries":
        """Load all deliveries from the ``delivery_files`` and ``delivery_lines`` tables."""
        return cls(
            read_table(spark, data_dir, "delivery_files"),
            read_table(spark, data_dir, "delivery_lines"),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, delivery_no: int
    ) -> "Deliveries":
        """Load one delivery from files named ``<source>.csv`` or ``<source>_<number>.csv``."""
        files, lines = raw_csv.read_text(spark, path)
        source = F.regexp_extract(
            "file_name", r"([^/]+?)(?:_[0-9]+)?\.csv(?:\.\w+)?\z", 1
        )
        key_columns = {"delivery_no": F.lit(delivery_no), "source_name": source}
        return cls(files.withColumns(key_columns), lines)

    def parsed_once(self) -> "Deliveries":
        """Eagerly parse all lines into a scratch table partitioned by delivery and source.

        Later queries read only the partitions they need and do not rescan the raw text.
        """
        if self._stored is None:
            is_valid = F.col("reason").isNull()
            parsed = raw_csv.parse_lines(
                self.files_with_columns, self.lines, "columns"
            ).select(
                *(
                    F.when(is_valid, F.col(name)).alias(name)
                    for name in ("columns", "values")
                ),
                *(
                    F.when(~is_valid, F.col(name)).alias(name)
                    for name in _REJECT_DETAIL_COLUMNS
                ),
                *TABLE_KEYS,
                is_valid.alias("readable"),
            )
            self._stored = materialize(parsed, *TABLE_KEYS, "readable")
        return self

    def schemas(self) -> DataFrame:
        """Return one row per landed table: its sorted ``columns``, file count and file id range."""
        return self.files_with_columns.groupBy(*TABLE_KEYS, "columns").agg(
            F.count("*").alias("n_files"),
            F.min("file_id").alias("first_file"),
            F.max("file_id").alias("last_file"),
        )

    @cached_property
    def files_with_columns(self) -> DataFrame:
        """The files, each with the merged ``columns`` of its landed table."""
        headers = F.collect_set("names").over(Window.partitionBy(*TABLE_KEYS))
        return self.files.withColumn(
            "columns", F.sort_array(F.array_distinct(F.flatten(headers)))
        )

    @cached_property
    def catalog(self) -> dict[int, dict[str, Row]]:
        """Rows of :meth:`schemas` keyed by delivery (oldest first) and source. Scans no lines."""
        by_delivery: dict[int, dict[str, Row]] = {}
        for schema in sorted(self.schemas().collect()):
            by_delivery.setdefault(schema.delivery_no, {})[schema.source_name] = schema
        return by_delivery

    def landed_rows(self) -> DataFrame:
        """Read all landed tables into one DataFrame in a single pass, even if their schemas differ.

        ``values`` aligns with the table's ``columns``; ``n_copies`` counts the row's source lines.
        """
        return deduplicate_with_counts(
            split_if_large(self._readable.select(*TABLE_KEYS, "values"))
        )

    def landed_cells(self) -> DataFrame:
        """Unpivot the landed tables into ``column_name`` and ``value``, including nulls.

        Tasks buffer shuffle data, and a parsed line is several times larger than its raw text, so
        large inputs are repartitioned before parsing and column names are joined after shuffling.
        """
        if self._stored is not None:
            valid_rows = self._readable
        else:
            lines = split_if_large(self.lines, "line_id")
            valid_rows = raw_csv.read_values(self.files_with_columns, lines, "columns")
        rows = split_if_large(valid_rows.select(*TABLE_KEYS, "values")).distinct()
        # An empty source name is read back from its partition directory as null.
        join_key = F.struct("delivery_no", F.coalesce("source_name", F.lit("")))
        schemas = self.schemas().select(join_key.alias("table"), "columns")
        cells = F.inline(F.arrays_zip("columns", "values")).alias(
            "column_name", "value"
        )
        return rows.join(F.broadcast(schemas), join_key == schemas.table).select(
            *TABLE_KEYS, cells
        )

    def landed_source(
        self, source: str, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a source's landed rows across all deliveries, with the given or required columns.

        Columns missing from a delivery are filled with null.
        """
        return self.remapped_source(source, {}, names).drop("remapped")

    def remapped_source(
        self,
        source: str,
        renames: Mapping[str, str],
        names: Sequence[str] | None = None,
    ) -> DataFrame:
        """Like :meth:`landed_source`, but a missing column falls back to its old name.

        ``renames`` maps old names to required ones. ``remapped`` flags deliveries that used any.
        """
        required = list(SOURCES[source] if names is None else names)
        indices_by_delivery = {}
        remapped_deliveries = []
        for delivery_no, schemas in self.catalog.items():
            columns = schemas[source].columns if source in schemas else []
            resolved = {
                new: old
                for old, new in resolve_column_names(columns, required, renames).items()
            }
            indices_by_delivery[delivery_no] = [
                columns.index(resolved[n]) if n in resolved else -1 for n in required
            ]
            if list(resolved) != list(resolved.values()):
                remapped_deliveries.append(delivery_no)
        index_map = F.create_map(
            *(F.lit(arg) for entry in indices_by_delivery.items() for arg in entry)
        )
        indices = index_map.cast("map<int,array<int>>")[F.col("delivery_no")]
        # Deduplicate before projecting, so rows that differ only in unselected columns are kept.
        source_rows = self._readable.filter(F.col("source_name") == source)
        distinct_rows = split_if_large(
            source_rows.select("delivery_no", "values")
        ).distinct()
        return distinct_rows.select(
            "delivery_no",
            *(
                F.get("values", indices[i]).alias(name)
                for i, name in enumerate(required)
            ),
            F.col("delivery_no").isin(remapped_deliveries).alias("remapped"),
        )

    def filled_fields(self) -> DataFrame:
        """Count non-null values in valid lines per ``file_id`` and header position (``place``)."""
        valid_rows = raw_csv.read_values(self.files, self.lines)
        fields = valid_rows.select(
            "file_id", F.posexplode("values").alias("place", "value")
        )
        return fields.groupBy("file_id", "place").agg(
            F.count("value").alias("n_values")
        )

    def rejects(self) -> DataFrame:
        """Return the malformed lines verbatim, each with its file name and rejection reason."""
        return self._unreadable.select(
            "line_id", *TABLE_KEYS, "file_name", "reason", "line_text"
        )

    def extract(self, delivery_no: int, strict: bool = True) -> dict[str, DataFrame]:
        """Return one delivery's parsed rows keyed by source, with the columns as delivered.

        In ``strict`` mode, a missing source or malformed line raises ``IngestError``.
        Otherwise those sources and lines are skipped.
        """
        source_schemas = self.catalog.get(delivery_no, {})
        schemas = [
            source_schemas[source] for source in SOURCES if source in source_schemas
        ]
        missing = [source for source in SOURCES if source not in source_schemas]
        if strict and missing:
            raise IngestError(
                f"delivery {delivery_no} has no file for {', '.join(missing)}"
            )
        scoped = (
            self._narrowed_to(schemas) if schemas and self._stored is None else self
        )
        if strict and (errors := scoped.parsed_once()._faults.get(delivery_no)):
            raise IngestError(
                f"{errors.n_lines} unreadable lines, such as in {errors.example}"
            )
        return {
            schema.source_name: scoped._table(schema)
            for schema in schemas
            if schema.columns
        }

    def _narrowed_to(self, schemas: Sequence[Row]) -> "Deliveries":
        """Filter to these tables of one delivery, pushing their file id range down to the scan."""
        min_file_id = min(schema.first_file for schema in schemas)
        max_file_id = max(schema.last_file for schema in schemas)
        lines = self.lines.filter(F.col("file_id").between(min_file_id, max_file_id))
        return Deliveries(self.files.filter(_matches_tables(schemas)), lines)

    def _table(self, schema: Row) -> DataFrame:
        return self._readable.filter(_matches_tables([schema])).select(
            *unpack_values(schema.columns)
        )

    @cached_property
    def _faults(self) -> dict[int, Row]:
        """Malformed line count across the four sources and an example file, keyed by delivery."""
        grouped = self._unreadable.filter(F.col("source_name").isin(*SOURCES)).groupBy(
            "delivery_no"
        )
        counts = grouped.agg(
            F.count("*").alias("n_lines"), F.min("file_name").alias("example")
        )
        return {row.delivery_no: row for row in counts.collect()}

    @property
    def _readable(self) -> DataFrame:
        if self._stored is not None:
            return self._stored.filter("readable")
        return raw_csv.read_values(self.files_with_columns, self.lines, "columns")

    @property
    def _unreadable(self) -> DataFrame:
        if self._stored is not None:
            return self._stored.filter(~F.col("readable"))
        return raw_csv.find_unreadable_lines(self.files, self.lines)


def unpack_values(names: Sequence[str]) -> list[Column]:
    """Unpack the ``values`` array by position into columns with the given names."""
    return [
        F.expr(f"`values`[{index}]").alias(name) for index, name in enumerate(names)
    ]


def _matches_tables(schemas: Sequence[Row]) -> Column:
    """Build a predicate matching the files or lines of the given tables of a single delivery."""
    sources = [schema.source_name for schema in schemas]
    return (F.col("delivery_no") == schemas[0].delivery_no) & F.col("source_name").isin(
        sources
    )
