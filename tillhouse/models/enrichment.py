"""Enrich orders and order lines with customer and product attributes, at their original grain.

The models accept typed tables or all-string landing tables. Null join keys never match, and
duplicate keys in a dimension table fan out the rows that reference them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import (
    NUMBER_PATTERN,
    is_malformed,
    is_number,
    is_string_column,
    parse_date,
    parse_number,
)
from tillhouse.operators.frames import any_of, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import MONEY, SOURCES

ORDER_COLUMNS = tuple(SOURCES["orders"])
LINE_COLUMNS = tuple(SOURCES["order_items"])
ENRICHED_ORDER_COLUMNS = (
    *ORDER_COLUMNS,
    "customer_country",
    "customer_segment",
    "customer_signup_date",
)
ENRICHED_LINE_COLUMNS = (
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
    "total_price",
    "product_name",
    "product_category",
)

# Raw string values are rounded to whole units and to cents before they are multiplied.
_FACTOR_TYPES = {"quantity": "decimal(10,0)", "unit_price": MONEY}


def _raise_if_malformed(value: Column, malformed: Column, *column_names: str) -> Column:
    """Return ``value``, or raise an error showing the raw input if it is null and ``malformed``."""
    message = F.concat(F.lit("malformed value in "), F.to_json(F.struct(*column_names)))
    return F.coalesce(value, F.when(malformed, F.raise_error(message)))


def has_malformed_number(lines: DataFrame) -> Column:
    """Return whether a line's quantity or unit price is non-null but not a valid number."""
    string_columns = [
        F.col(name) for name in _FACTOR_TYPES if is_string_column(lines, name)
    ]
    return any_of(column.isNotNull() & ~is_number(column) for column in string_columns)


def line_total(lines: DataFrame, strict: bool = True) -> Column:
    """Return the exact product of quantity and unit price, or null if either is null.

    With ``strict``, a malformed number fails the job so it is not mistaken for missing revenue.
    Otherwise the line's total is null.
    """
    string_columns = [name for name in _FACTOR_TYPES if is_string_column(lines, name)]
    quantity, price = (
        parse_number(F.col(name), data_type) if name in string_columns else F.col(name)
        for name, data_type in _FACTOR_TYPES.items()
    )
    if strict and string_columns:
        return _raise_if_malformed(
            quantity * price, has_malformed_number(lines), *string_columns
        )
    return quantity * price


def has_malformed_date(orders: DataFrame) -> Column:
    """Return whether ``order_date`` is non-null but not a valid date."""
    return is_malformed(F.col("order_date"), order_day(orders, strict=False))


def order_day(orders: DataFrame, strict: bool = True) -> Column:
    """Parse ``order_date``. Malformed values fail the job if ``strict`` and are null otherwise."""
    raw_date = F.col("order_date")
    if not is_string_column(orders, "order_date"):
        return raw_date
    parsed_date = parse_date(raw_date)
    return (
        _raise_if_malformed(parsed_date, raw_date.isNotNull(), "order_date")
        if strict
        else parsed_date
    )


def join_dimension(
    facts: DataFrame, lookup: DataFrame, key: str, split_lookup: bool = False
) -> DataFrame:
    """Left-join orders or lines to a dimension. Hot key detection reads only the key and row id."""
    row_id = next(
        (name for name in ("item_id", "order_id") if name in facts.columns), None
    )
    base = facts.select(key, row_id).distinct() if row_id else facts
    return lookup_join(facts, lookup, key, base=base, split_lookup=split_lookup)


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order with its customer's country, segment and sign-up date; null if unknown."""
    attributes = customers.select(
        "customer_id",
        *(
            F.col(name).alias(f"customer_{name}")
            for name in ("country", "segment", "signup_date")
        ),
    )
    joined = join_dimension(
        orders.select(*ORDER_COLUMNS), attributes, "customer_id", split_lookup=True
    )
    return joined.select(*ENRICHED_ORDER_COLUMNS)


def _join_products(order_items: DataFrame, products: DataFrame) -> DataFrame:
    attributes = products.select(
        "product_id",
        *(F.col(name).alias(f"product_{name}") for name in ("name", "category")),
    )
    joined = join_dimension(
        order_items.select(*LINE_COLUMNS), attributes, "product_id", split_lookup=True
    )
    return joined.withColumn("total_price", line_total(joined))


def enrich_order_items(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the line total and the product's name and category (null if unmatched) to each line."""
    return _join_products(order_items, products).select(*ENRICHED_LINE_COLUMNS)


def join_orders_with_items(
    customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return the line-level detail behind the order mart: one row per enriched order and line.

    An order without lines yields one row with ``has_line`` false; orphan lines are dropped.
    A left join could not split a skewed order that has a large share of all lines, so the lines
    are inner-joined to the orders and then unioned with the orders that have no lines.
    """
    header_columns = [
        "order_id",
        "order_date",
        "status",
        "customer_country",
        "customer_segment",
    ]
    detail_columns = ["product_id", "product_category", "quantity", "total_price"]
    orders = orders.select(*ORDER_COLUMNS)
    order_items = order_items.select(*LINE_COLUMNS)
    enriched = enrich_orders(orders, customers)
    lines = _join_products(order_items, products)
    matched = lookup_join(
        lines, enriched.select(*header_columns), "order_id", "inner", base=order_items
    )
    line_order_ids = order_items.select("order_id").distinct()
    empty_orders = lookup_join(
        enriched, line_order_ids, "order_id", "left_anti", base=orders
    )
    detail = union_all([matched.withColumn("has_line", F.lit(True)), empty_orders])
    return detail.fillna(False, "has_line").select(
        *header_columns, "has_line", *detail_columns
    )


def build_enriched_models(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build both enrichment models from the four source tables, keyed by view name."""
    return {
        "int_orders_enriched": enrich_orders(sources["orders"], sources["customers"]),
        "int_order_items_enriched": enrich_order_items(
            sources["order_items"], sources["products"]
        ),
    }


def build_view_queries() -> dict[str, str]:
    """Return the SQL for both enrichment models as catalog views over all-string landing tables.

    Each ``{source}`` is a placeholder for a table name. A view cannot store a list of hot keys,
    so these joins rely on Spark's adaptive skew handling.
    """
    factors = (
        f"CASE WHEN {name} RLIKE r'{NUMBER_PATTERN}' THEN CAST({name} AS {data_type})"
        f" WHEN {name} IS NOT NULL THEN raise_error(concat('malformed value in {name}: ', {name}))"
        " END"
        for name, data_type in _FACTOR_TYPES.items()
    )
    return {
        "int_orders_enriched": (
            "SELECT o.order_id, customer_id, o.store_id, o.order_date, o.status,"
            " c.country AS customer_country, c.segment AS customer_segment,"
            " c.signup_date AS customer_signup_date"
            " FROM {orders} o LEFT JOIN {customers} c USING (customer_id)"
        ),
        "int_order_items_enriched": (
            "SELECT order_id, product_id, quantity, unit_price,"
            f" {' * '.join(factors)} AS total_price,"
            " p.name AS product_name, p.category AS product_category FROM {order_items}"
            " LEFT JOIN (SELECT product_id, name, category FROM {products}) p USING (product_id)"
        ),
    }
