"""Reprocess quarantined rows after repairing their misspelled labels."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.operators.frames import union_all
from tillhouse.operators.sizing import split_if_large
from tillhouse.plans.ingest import (
    judge_rows,
    get_landed_table_name,
    get_quarantine_table_name,
)
from tillhouse.quality.suites import STAGING_SUITE
from tillhouse.schema import SOURCES
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize

# Known aliases for allowed values, by column.
ALIASES = {"country": {"GB": "UK"}, "status": {"canceled": "cancelled"}}


def get_repairs_table_name(source: str) -> str:
    """Return the name of the audit table that logs original and repaired values with their rows."""
    return f"quarantine.{source}_repairs"


def replay_quarantine(
    warehouse: Warehouse, aliases: Mapping[str, Mapping[str, str]] = ALIASES
) -> dict[str, DataFrame]:
    """Repair and revalidate the quarantined rows, moving those that pass to staging.

    A label that matches an allowed value or alias, ignoring surrounding spaces and ASCII case, is
    replaced with the canonical value. Rows with duplicate IDs were all quarantined together, so
    accepted rows need no revalidation. Returns each source's revalidated rows with ``reasons``.
    """
    warehouse.reopen()
    if not all(
        warehouse.written_together(
            get_landed_table_name(s), get_quarantine_table_name(s)
        )
        for s in SOURCES
    ):
        raise DataError("the staging tables were not landed with a quarantine")
    quarantined_dfs = {
        source: warehouse.pinned(get_quarantine_table_name(source))
        for source in SOURCES
    }
    repair_exprs = {source: _repairs(source, aliases) for source in SOURCES}
    validated_dfs = run_concurrently(
        warehouse.spark,
        lambda name: _revalidate_rows(name, quarantined_dfs[name], repair_exprs[name]),
        SOURCES,
    )

    tables, is_valid = {}, F.col("reasons") == ""
    for source, df in validated_dfs.items():
        if not repair_exprs[source]:
            continue
        accepted_df = warehouse.pinned(get_landed_table_name(source))
        tables[get_landed_table_name(source)] = accepted_df.unionByName(
            df.filter(is_valid).drop("reasons")
        )
        tables[get_quarantine_table_name(source)] = df.filter(~is_valid)
        repair_logs = [
            _build_repair_log(quarantined_dfs[source], *repair)
            for repair in repair_exprs[source].items()
        ]
        if warehouse.exists(get_repairs_table_name(source)):
            repair_logs.append(warehouse.pinned(get_repairs_table_name(source)))
        tables[get_repairs_table_name(source)] = split_if_large(
            union_all(repair_logs)
        ).distinct()
    warehouse.replace(tables, warehouse.origin(get_landed_table_name("orders")))
    return validated_dfs


def _repairs(
    source: str, aliases: Mapping[str, Mapping[str, str]]
) -> dict[str, Column]:
    """Return a repair expression for each source column that has an allowed-values check."""
    return {
        check.column: _repair_label(
            F.col(check.column), check.values, aliases.get(check.column, {})
        )
        for check in STAGING_SUITE
        if check.table == f"stg_{source}" and check.kind == "invalid"
    }


def _repair_label(
    label: Column, allowed_values: Sequence[str], aliases: Mapping[str, str]
) -> Column:
    def normalize(text: Column) -> Column:
        return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)

    mappings = [*zip(allowed_values, allowed_values), *aliases.items()]
    matches = (
        F.when(normalize(label) == normalize(F.lit(variant)), canonical)
        for variant, canonical in mappings
    )
    return F.coalesce(*matches, label)


def _revalidate_rows(
    source: str, quarantined_df: DataFrame, repair_exprs: Mapping[str, Column]
) -> DataFrame:
    """Repair and revalidate rows, keeping ``min:`` failures as numbers may be too long to parse."""
    min_failures = F.filter(
        F.split("reasons", ","), lambda reason: reason.startswith("min:")
    )
    repaired_df = quarantined_df.withColumns(
        {**repair_exprs, "_minimums": min_failures}
    ).drop("reasons")
    validated_df = judge_rows(source, split_if_large(repaired_df).distinct())
    reasons = F.array_union(F.array_remove(F.split("reasons", ","), ""), "_minimums")
    reasons_str = F.array_join(F.sort_array(reasons), ",")
    return materialize(
        validated_df.withColumn("reasons", reasons_str).drop("_minimums")
    )


def _build_repair_log(
    quarantined_df: DataFrame, column: str, repaired: Column
) -> DataFrame:
    audit_columns = {
        "column_name": F.lit(column),
        "original": F.col(column),
        "repaired": repaired,
    }
    return (
        quarantined_df.drop("reasons")
        .filter(F.col(column) != repaired)
        .withColumns(audit_columns)
    )
