"""Key integrity checks: orphan keys, conflicting duplicates and their impact on revenue."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.marts import aggregate_enriched_lines, build_weighted_orders
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import materialize_for_broadcast
from tillhouse.schema import SOURCES, get_id_column

# Each relation is (join key, source, reference). Orphans are source keys not in the reference.
RELATIONS = {
    "order_without_customer": ("customer_id", "orders", "customers"),
    "line_without_order": ("order_id", "order_items", "orders"),
    "line_without_product": ("product_id", "order_items", "products"),
    "order_without_lines": ("order_id", "orders", "order_items"),
}

_FOREIGN_KEYS = {"orders": ["customer_id"], "order_items": ["order_id", "product_id"]}


def _unpivot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.unpivot([], keys, "key_name", "key_value")


def find_orphan_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the unmatched key values and their row counts for each relation.

    Null keys never match. All four relations are derived from one aggregation by key value.
    """
    keys = sorted({key for key, _, _ in RELATIONS.values()})
    key_values = union_all(
        _unpivot_keys(rows, [key for key in keys if key in SOURCES[source]]).withColumn(
            "source", F.lit(source)
        )
        for source, rows in sources.items()
    )
    counts = key_values.groupBy("key_name", "key_value").agg(
        *(F.count_if(F.col("source") == source).alias(source) for source in SOURCES)
    )

    def build_orphan_struct(
        relation: str, key: str, source_table: str, reference_table: str
    ) -> Column:
        is_unmatched = F.col("key_value").isNull() | (F.col(reference_table) == 0)
        n_rows = F.when((F.col("key_name") == key) & is_unmatched, F.col(source_table))
        return F.struct(
            F.lit(relation).alias("relation"), "key_value", n_rows.alias("n_rows")
        )

    orphan_structs = F.array(
        *(build_orphan_struct(relation, *spec) for relation, spec in RELATIONS.items())
    )
    return counts.select(F.inline(orphan_structs)).filter(F.col("n_rows") > 0)


def find_key_conflicts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return IDs with multiple distinct rows, their differing columns and referencing row counts.

    The referencing rows are those that fan out in a join. Duplicate IDs are found first with a
    count per ID, so that only their rows are compared and only their references are counted.
    """
    duplicate_ids = {
        get_id_column(source): _find_duplicate_ids(source, rows)
        for source, rows in sources.items()
    }

    def filter_to_duplicate_ids(source: str, key: str) -> DataFrame:
        rows = sources[source]
        return (
            lookup_join(rows, duplicate_ids[key], key, "left_semi")
            if key in duplicate_ids
            else rows
        )

    conflicts = union_all(
        _conflicts(name, filter_to_duplicate_ids(name, get_id_column(name)))
        for name in sources
    )
    references = union_all(
        _unpivot_keys(filter_to_duplicate_ids(source, key), [key])
        for source, keys in _FOREIGN_KEYS.items()
        for key in keys
    )
    reference_counts = references.groupBy(
        "key_name", F.col("key_value").alias("row_id")
    ).count()
    return conflicts.join(reference_counts, ["key_name", "row_id"], "left").select(
        "table_name",
        "row_id",
        "n_versions",
        "differing_columns",
        F.coalesce("count", F.lit(0)).alias("n_referring"),
    )


def _find_duplicate_ids(source: str, rows: DataFrame) -> DataFrame:
    key = get_id_column(source)
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).count()
    return materialize_for_broadcast(counts.filter(F.col("count") > 1).select(key))


def _conflicts(source: str, rows: DataFrame) -> DataFrame:
    key, *attributes = SOURCES[source]

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    differing_columns = F.concat_ws(
        ",", *(F.when(has_conflict(name), name) for name in attributes)
    )
    return (
        rows.groupBy(F.col(key).alias("row_id"))
        .agg(
            F.count(key).alias("n_versions"),
            differing_columns.alias("differing_columns"),
        )
        .filter(F.col("n_versions") > 1)
        .withColumns(
            {"table_name": F.lit(source), "key_name": F.lit(get_id_column(source))}
        )
    )


def reconcile_marts(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the orders whose revenue differs between the two marts, with the reason.

    The category mart counts every line once. The order mart counts it once per matching enriched
    order row: never for a null or unknown order, and multiple times when a duplicate key fans out.
    """
    line_totals = aggregate_enriched_lines(sources["order_items"], sources["products"])
    orders = build_weighted_orders(sources["orders"], sources["customers"])
    order_row_counts = orders.groupBy("order_id").agg(F.sum("weight").alias("weight"))
    n_rows = F.coalesce("weight", F.lit(0))
    revenue = F.col("revenue")
    reason = (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(n_rows == 0, "unknown_order")
        .otherwise("repeated_key")
    )
    return (
        line_totals.join(order_row_counts, "order_id", "left")
        .filter((n_rows != 1) & (revenue != 0))
        .select(
            "order_id",
            n_rows.alias("n_order_rows"),
            revenue.alias("line_revenue"),
            (revenue * n_rows).alias("mart_revenue"),
            (revenue * (n_rows - 1)).alias("difference"),
            reason.alias("reason"),
        )
    )
