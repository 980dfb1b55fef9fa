"""Schema drift handling: back up a source, remap its columns in a view, and roll back both."""

from collections.abc import Mapping, Sequence

from tillhouse.functions.text import named
from tillhouse.operators.cleaning import resolve_column_names
from tillhouse.plans.build import staging_view
from tillhouse.plans.ingest import get_landed_table_name
from tillhouse.schema import SOURCES
from tillhouse.sources.warehouse import Warehouse

# Known drifted column names in the customers source, mapped to the required names.
OLD_CUSTOMER_NAMES = {
    "id": "customer_id",
    "region": "country",
    "created_at": "signup_date",
    "tier": "segment",
}


def get_backup_table_name(source: str) -> str:
    """Return the name of the backup table for a source."""
    return f"staging.{source}_backup"


def create_backup(warehouse: Warehouse, source: str, columns: Sequence[str]) -> int:
    """Overwrite a landed table's backup with the given columns. Later loads leave it untouched."""
    backup_df = warehouse.table(get_landed_table_name(source)).select(
        *map(named, columns)
    )
    return warehouse.replace({get_backup_table_name(source): backup_df})[
        get_backup_table_name(source)
    ]


def repair_view(warehouse: Warehouse, source: str, renames: Mapping[str, str]) -> None:
    """Alias drifted columns to their required names in the staging view, without copying data."""
    table_name = get_landed_table_name(source)
    resolved_columns = resolve_column_names(
        warehouse.table(table_name).columns, list(SOURCES[source]), renames
    )
    warehouse.define_view(staging_view(source), table_name, resolved_columns)


def simulate_schema_drift(
    warehouse: Warehouse, source: str, renames: Mapping[str, str]
) -> None:
    """Point the staging view at a backup, using old column names, to test the quality gate."""
    create_backup(warehouse, source, list(renames.values()))
    old_names = {required: old for old, required in renames.items()}
    warehouse.define_view(
        staging_view(source), get_backup_table_name(source), old_names
    )


def restore_view(warehouse: Warehouse, source: str) -> None:
    """Point the staging view back at the live table and drop the backup. Idempotent."""
    warehouse.define_view(staging_view(source), get_landed_table_name(source))
    warehouse.drop_table(get_backup_table_name(source))
