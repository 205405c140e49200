"""Column lists and schemas of the raw feeds and of the derived datasets."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# The eighteen event fields, in export order.
EVENT_FIELDS = [
    "event_id",
    "transaction_id",
    "store_id",
    "store_city",
    "province",
    "store_region",
    "event_timestamp",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "discount_amount",
    "final_price",
    "promotion_flag",
    "promotion_id",
    "payment_type",
    "loyalty_flag",
]

# Landing position of a raw event line: its file and its line within the file.
ARRIVAL_FIELDS = ["source_file", "line_number"]

RAW_EVENTS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in EVENT_FIELDS]
    + [StructField("source_file", StringType()), StructField("line_number", LongType())]
)

RAW_FIELDS_SCHEMA = StructType([StructField(name, StringType()) for name in EVENT_FIELDS])

# Keyed table: the row key, then the seventeen other event cells as strings.
KEYED_COLUMNS = [
    "row_key",
    "transaction_id",
    "event_timestamp",
    "payment_type",
    "loyalty_flag",
    "product_id",
    "product_name",
    "category",
    "store_id",
    "store_city",
    "province",
    "store_region",
    "quantity",
    "unit_price",
    "discount_amount",
    "final_price",
    "promotion_flag",
    "promotion_id",
]

# Columns that transform_events appends to the clean events.
DERIVED_COLUMNS = [
    "hour_of_day",
    "day_of_week",
    "month",
    "weekend_indicator",
    "net_sales",
    "discount_percentage",
    "promotion_status",
]

TRANSFORMED_COLUMNS = EVENT_FIELDS + DERIVED_COLUMNS

# Columns that enrich_events appends to the transformed events.
ENRICHMENT_COLUMNS = [
    "reference_store_city",
    "reference_province",
    "reference_store_region",
    "catalog_product_name",
    "catalog_category",
    "base_unit_price",
    "promotion_name",
    "promotion_start_date",
    "promotion_end_date",
    "promotion_discount_rate",
]

TYPED_COLUMNS = [c for c in KEYED_COLUMNS if c != "promotion_id"]

TRANSACTION_KEYS = [
    "transaction_id",
    "store_id",
    "store_city",
    "province",
    "store_region",
    "payment_type",
    "loyalty_flag",
]

EXTRACT_COLUMNS = [
    "transaction_id",
    "store_id",
    "store_region",
    "loyalty_flag",
    "payment_type",
    "total_quantity",
    "distinct_products",
    "transaction_value",
]

STORES_SCHEMA = StructType(
    [StructField(n, StringType()) for n in ("store_id", "store_city", "province", "store_region")]
)
PRODUCTS_SCHEMA = StructType(
    [StructField(n, StringType()) for n in ("product_id", "product_name", "category")]
    + [StructField("base_unit_price", DoubleType())]
)
PROMOTIONS_SCHEMA = StructType(
    [StructField(n, StringType()) for n in ("promotion_id", "product_id", "promotion_name", "start_date", "end_date")]
    + [StructField("discount_rate", DoubleType())]
)
