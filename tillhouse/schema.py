"""Schemas and accepted values for the shop's four sources and their change feeds."""

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

# Required columns of each source, in order, with their types. The first column is the id.
SOURCES = {
    "customers": {
        "customer_id": "bigint",
        "country": "string",
        "signup_date": "date",
        "segment": "string",
    },
    "products": {
        "product_id": "bigint",
        "name": "string",
        "category": "string",
        "cost": MONEY,
    },
    "orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "store_id": "bigint",
        "order_date": "date",
        "status": "string",
    },
    "order_items": {
        "item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": MONEY,
    },
}

# Accepted values for the four categorical columns. Values must match exactly.
COUNTRIES = ("FR", "DE", "US", "UK", "ES")
SEGMENTS = ("retail", "enterprise", "vip")
STATUSES = ("pending", "shipped", "cancelled")
CATEGORIES = ("electronics", "clothing", "sports", "home")

# CDC metadata columns that precede the source columns in a change feed.
CHANGE_COLUMNS = {
    "change_id": "bigint",
    "op": "string",
    "changed_at": "timestamp",
    "received_at": "timestamp",
}
INSERT, DELETE = "I", "D"

# Change feed name for each source that has one.
FEEDS = {
    "orders": "order_feed",
    "order_items": "item_feed",
    "customers": "customer_feed",
}


def get_id_column(source: str) -> str:
    """Return the source's primary key column. The constraint is not enforced."""
    return next(iter(SOURCES[source]))


def feed_schema(source: str) -> str:
    """Return the schema of the source's change feed as a DDL string."""
    columns = CHANGE_COLUMNS | SOURCES[source]
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
