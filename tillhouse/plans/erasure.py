"""Erase customers, their orders and their order items from all warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.models.marts import CATEGORY_MART, ORDER_MART, build_marts
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.build import relation_of
from tillhouse.plans.ingest import get_landed_table_name
from tillhouse.schema import SOURCES
from tillhouse.sources.warehouse import Warehouse
from tillhouse.storage import materialize, scratch_scope


def erase_customers(warehouse: Warehouse, customers_df: DataFrame) -> dict[str, int]:
    """Delete every row that references one of the given ``customer_id``s or their orders.

    Covers staging, backup and quarantine tables, and rebuilds the marts from the remaining data.
    All tables are replaced atomically, so no order items are orphaned. Files of older versions are
    then truncated. An interrupted job can be completed by rerunning it. Returns the remaining row
    count per table.
    """
    warehouse.reopen()
    mart_names = {relation_of(mart) for mart in (ORDER_MART, CATEGORY_MART)}
    snapshots = {
        name: warehouse.pinned(name)
        for name in warehouse.tables()
        if name not in mart_names
    }
    for source, columns in SOURCES.items():
        landed_df = snapshots.get(get_landed_table_name(source))
        if landed_df is None or not columns.keys() <= set(landed_df.columns):
            raise DataError(
                f"{source} lacks required columns, so an erasure could miss its rows"
            )

    with scratch_scope(warehouse.spark):
        ids_to_erase = {
            "customer_id": materialize(
                customers_df.select("customer_id").dropna().distinct()
            )
        }
        order_id_dfs = (
            _join_on_string_key(df, ids_to_erase["customer_id"], "semi").select(
                F.col("order_id").cast("string")
            )
            for df in snapshots.values()
            if {"customer_id", "order_id"} <= set(df.columns)
        )
        ids_to_erase["order_id"] = materialize(
            union_all(order_id_dfs).dropna().distinct()
        )

        updated_tables = {}
        for name, df in snapshots.items():
            for key in sorted(ids_to_erase.keys() & set(df.columns)):
                updated_tables[name] = _join_on_string_key(
                    updated_tables.get(name, df), ids_to_erase[key], "left_anti"
                )
        if any(map(warehouse.exists, mart_names)):
            sources = {
                source: (snapshots | updated_tables)[get_landed_table_name(source)]
                for source in SOURCES
            }
            updated_tables |= {
                relation_of(mart): df for mart, df in build_marts(sources).items()
            }
        written_counts = warehouse.replace(
            updated_tables, warehouse.origin(get_landed_table_name("orders"))
        )
    warehouse.empty_old_versions()
    return written_counts


def _join_on_string_key(df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Join on the key cast to string, since tables may be typed or landed as all strings."""
    (key,) = ids_df.columns
    join_key = F.col(key).cast("string").alias("_id")
    return lookup_join(
        df.select("*", join_key), ids_df.select(join_key), "_id", how
    ).drop("_id")
