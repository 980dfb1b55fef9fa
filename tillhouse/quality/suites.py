"""Built-in data quality checks for each layer: 83 rules in four suites."""

from tillhouse.models.enrichment import ENRICHED_LINE_COLUMNS, ENRICHED_ORDER_COLUMNS
from tillhouse.models.marts import (
    CATEGORY_MART,
    CATEGORY_MART_COLUMNS,
    ORDER_MART,
    ORDER_MART_COLUMNS,
)
from tillhouse.quality.checks import (
    Check,
    RowCountBounds,
    accepted_values,
    duplicate,
    invalid,
    minimum,
    missing,
    not_null,
    required_columns,
    row_count,
    row_count_within,
    suite,
    unique,
)
from tillhouse.schema import CATEGORIES, COUNTRIES, SEGMENTS, SOURCES, STATUSES

# The 28 blocking checks: any failure stops downstream builds. A negative price only warns.
STAGING_SUITE = suite(
    "staging",
    {
        "stg_customers": [
            required_columns(*SOURCES["customers"]),
            row_count(),
            missing("customer_id"),
            duplicate("customer_id"),
            invalid("segment", SEGMENTS),
            invalid("country", COUNTRIES),
        ],
        "stg_orders": [
            required_columns(*SOURCES["orders"]),
            row_count(),
            *map(missing, ("order_id", "customer_id", "order_date")),
            duplicate("order_id"),
            invalid("status", STATUSES),
        ],
        "stg_order_items": [
            required_columns(*SOURCES["order_items"]),
            row_count(),
            *map(missing, ("order_id", "product_id", "quantity", "unit_price")),
            minimum("quantity", fail_below=1),
            minimum("unit_price", warn_below=0),
        ],
        "stg_products": [
            required_columns(*SOURCES["products"]),
            row_count(),
            *map(missing, ("product_id", "name")),
            duplicate("product_id"),
            invalid("category", CATEGORIES),
            minimum("cost", fail_below=0),
        ],
    },
)

# The 16 non-blocking column checks on the marts: failures are reported, but the marts are kept.
MART_COLUMNS_SUITE = suite(
    "mart_columns",
    {
        ORDER_MART: [
            unique("order_id"),
            *map(not_null, ORDER_MART_COLUMNS),
            accepted_values("status", STATUSES),
            accepted_values("customer_country", COUNTRIES),
            accepted_values("customer_segment", SEGMENTS),
        ],
        CATEGORY_MART: [
            unique("product_category"),
            *map(not_null, CATEGORY_MART_COLUMNS),
            accepted_values("product_category", CATEGORIES),
        ],
    },
)

_ORDER_VALUE_CHECKS = (
    invalid("status", STATUSES),
    invalid("customer_segment", SEGMENTS),
    invalid("customer_country", COUNTRIES),
)


def build_intermediate_suite(
    order_volume: RowCountBounds = RowCountBounds(95, 105, percent_of="stg_orders"),
    line_volume: RowCountBounds = RowCountBounds(98, 102, percent_of="stg_order_items"),
) -> tuple[Check, ...]:
    """Build the 20 checks that enrichment preserved row counts and resolved every lookup."""
    return suite(
        "intermediate",
        {
            "int_orders_enriched": [
                required_columns(*ENRICHED_ORDER_COLUMNS),
                row_count_within(order_volume),
                duplicate("order_id"),
                *map(missing, ("order_id", "customer_id", "order_date")),
                *map(missing, ("customer_country", "customer_segment")),
                *_ORDER_VALUE_CHECKS,
            ],
            "int_order_items_enriched": [
                required_columns(*ENRICHED_LINE_COLUMNS),
                row_count_within(line_volume),
                *map(
                    missing,
                    ("order_id", "product_id", "product_name", "product_category"),
                ),
                invalid("product_category", CATEGORIES),
                minimum("total_price", warn_below=0),
                minimum("quantity", fail_below=1),
            ],
        },
    )


def build_mart_suite(
    order_volume: RowCountBounds = RowCountBounds(
        95, 105, percent_of="int_orders_enriched"
    ),
    n_categories: int = len(CATEGORIES),
) -> tuple[Check, ...]:
    """Build the 19 checks on the marts' grain, completeness and numeric lower bounds."""
    return suite(
        "marts",
        {
            ORDER_MART: [
                required_columns(*ORDER_MART_COLUMNS),
                row_count_within(order_volume),
                duplicate("order_id"),
                *map(missing, ("order_id", "total_amount", "nb_products")),
                minimum("nb_products", fail_below=1),
                minimum("total_amount", warn_below=0),
                *_ORDER_VALUE_CHECKS,
            ],
            CATEGORY_MART: [
                required_columns(*CATEGORY_MART_COLUMNS),
                row_count("=", n_categories),
                duplicate("product_category"),
                *map(missing, ("product_category", "total_revenue")),
                minimum("total_revenue", fail_below=0),
                minimum("nb_orders", fail_below=1),
                invalid("product_category", CATEGORIES),
            ],
        },
    )
