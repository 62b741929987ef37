"""Column contracts of the sales feeds, the product sheet and the cleaned fact."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen sales fields every feed is expected to carry, in contract order.
SALES_FIELDS: tuple[str, ...] = (
    "transaction_id", "customer_id", "customer_name", "product_id", "price",
    "product_name", "category", "purchase_location", "city", "transaction_date",
    "quantity", "payment_method", "discount", "email", "phone", "payment_status",
)

# Raw types after conforming a feed: mixed cells (dates, discounts, phones) are text.
RAW_TYPES: dict[str, T.DataType] = {
    "transaction_id": T.LongType(),
    "customer_id": T.LongType(),
    "customer_name": T.StringType(),
    "product_id": T.LongType(),
    "price": T.DoubleType(),
    "product_name": T.StringType(),
    "category": T.StringType(),
    "purchase_location": T.StringType(),
    "city": T.StringType(),
    "transaction_date": T.StringType(),
    "quantity": T.DoubleType(),
    "payment_method": T.StringType(),
    "discount": T.StringType(),
    "email": T.StringType(),
    "phone": T.StringType(),
    "payment_status": T.StringType(),
}

# Extra columns the store exports carry after the sales fields.
FEED_EXTRAS: dict[str, T.DataType] = {
    "exported_at": T.TimestampNTZType(),
    "store_code": T.StringType(),
}

# Columns the cleaning job derives.
DERIVED: dict[str, T.DataType] = {
    "revenue": T.DoubleType(),
    "year": T.IntegerType(),
    "month": T.IntegerType(),
    "month_name": T.StringType(),
    "quarter": T.IntegerType(),
}

# Sale records are duplicates of one sale when they agree on these columns.
DEDUP_KEY: tuple[str, ...] = ("transaction_id", "customer_id", "product_id", "quantity", "transaction_date")

DIMENSION_FIELDS: tuple[str, ...] = ("product_id", "product_name", "category", "price")

FEED_NAMES: tuple[str, ...] = ("retail_data1", "retail_data2")
DIMENSION_NAME = "product_details"

RAW_COLUMNS: tuple[str, ...] = SALES_FIELDS + tuple(FEED_EXTRAS)
FACT_COLUMNS: tuple[str, ...] = RAW_COLUMNS + tuple(DERIVED)


def fact_schema(with_extras: bool = True) -> T.StructType:
    """Schema of the cleaned fact."""
    types = dict(RAW_TYPES)
    types["transaction_date"] = T.TimestampNTZType()
    types["discount"] = T.DoubleType()
    if with_extras:
        types.update(FEED_EXTRAS)
    types.update(DERIVED)
    return T.StructType([T.StructField(n, t, True) for n, t in types.items()])
