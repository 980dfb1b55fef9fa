"""Synthetic shop data for seeding a new environment and testing the data quality checks."""

import logging
from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.draws import random_choice, random_integer, row_hash
from tillhouse.schema import CATEGORIES, COUNTRIES, SEGMENTS, SOURCES, STATUSES

log = logging.getLogger(__name__)

# Row counts for a small demo dataset.
DEFAULT_ROWS = {"customers": 50, "products": 30, "orders": 200, "order_items": 500}

# Inclusive ranges of the generated values.
STORES = (1, 9)
QUANTITIES = (1, 4)
PRICES = (10, 300)
COSTS = (5, 200)
FIRST_SIGNUP = date(2023, 1, 1)
FIRST_ORDER = date(2024, 1, 1)

ANOMALOUS_PRICE = Decimal("-99.99")

_PARENT_SOURCES = {"orders": ("customers",), "order_items": ("orders", "products")}


def generate_sources(
    spark: SparkSession,
    row_counts: Mapping[str, int] = DEFAULT_ROWS,
    seed: int = 0,
    days: int = 365,
) -> dict[str, DataFrame]:
    """Generate four valid sources with ``row_counts`` rows, ids from 1 and referential integrity.

    Each random value is derived from the seed, column and row id, so a seed produces the same
    tables on any cluster. Dates increase with the id and wrap around after ``days``.
    """
    for source, parents in _PARENT_SOURCES.items():
        if row_counts[source] and not all(row_counts[parent] for parent in parents):
            raise ValueError(f"{source} need some {' and '.join(parents)} to refer to")
    row_id = F.col("id")

    def seeded_hash(column: str) -> Column:
        return row_hash(f"{seed}/{column}", ["id"])

    def random_amount(column: str, low: int, high: int) -> Column:
        return random_integer(seeded_hash(column), low * 100, high * 100) * F.lit(
            Decimal("0.01")
        )

    def random_foreign_key(source: str) -> Column:
        return random_integer(seeded_hash(source), 1, max(row_counts[source], 1))

    def sequential_date(start_date: date) -> Column:
        return F.date_add(F.lit(start_date), ((row_id - 1) % days).cast("int"))

    columns = {
        "customers": {
            "customer_id": row_id,
            "country": random_choice(seeded_hash("country"), COUNTRIES),
            "signup_date": sequential_date(FIRST_SIGNUP),
            "segment": random_choice(seeded_hash("segment"), SEGMENTS),
        },
        "products": {
            "product_id": row_id,
            "name": F.concat(F.lit("Product_"), row_id.cast("string")),
            "category": random_choice(seeded_hash("category"), CATEGORIES),
            "cost": random_amount("cost", *COSTS),
        },
        "orders": {
            "order_id": row_id,
            "customer_id": random_foreign_key("customers"),
            "store_id": random_integer(seeded_hash("store_id"), *STORES),
            "order_date": sequential_date(FIRST_ORDER),
            "status": random_choice(seeded_hash("status"), STATUSES),
        },
        "order_items": {
            "item_id": row_id,
            "order_id": random_foreign_key("orders"),
            "product_id": random_foreign_key("products"),
            "quantity": random_integer(seeded_hash("quantity"), *QUANTITIES),
            "unit_price": random_amount("unit_price", *PRICES),
        },
    }
    return {
        source: spark.range(1, row_counts[source] + 1).select(
            *(
                columns[source][name].cast(dtype).alias(name)
                for name, dtype in types.items()
            )
        )
        for source, types in SOURCES.items()
    }


def inject_anomaly(order_items: DataFrame, seed: int = 0) -> DataFrame:
    """Deduplicate the lines and add ``new_unit_price``, made negative on one ``injected`` line.

    The line with the lowest seeded hash is selected, so its id need not be present or unique.
    """
    columns = order_items.columns
    target_row = order_items.orderBy(row_hash(seed, columns), *columns).first()
    is_injected = F.lit(target_row is not None)
    if target_row is not None:
        log.info("price set to %s on the line %s", ANOMALOUS_PRICE, target_row.asDict())
        for name in columns:
            is_injected &= F.col(name).eqNullSafe(F.lit(target_row[name]))
    anomalous_price = F.lit(ANOMALOUS_PRICE).cast(
        order_items.schema["unit_price"].dataType
    )
    price = F.when(is_injected, anomalous_price).otherwise(F.col("unit_price"))
    return order_items.distinct().withColumns(
        {"new_unit_price": price, "injected": is_injected}
    )
