"""The raw layer: nine all-text tables of the marketplace extracts.

Every raw column is nullable text; jobs cast what they need. A raw layer lives
in a folder holding one Parquet dataset per table, named ``raw_<table>.parquet``.
Reading is lazy, so Catalyst prunes unused columns and pushes filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order of each raw table, as the extracts deliver them (the source's
# spellings, 'lenght' included).
RAW_COLUMNS: dict[str, list[str]] = {
    "customers": [
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    ],
    "geolocation": [
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
        "geolocation_state",
    ],
    "order_items": [
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    ],
    "order_payments": [
        "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    ],
    "order_reviews": [
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    ],
    "orders": [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
        "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
    ],
    "products": [
        "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    ],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "category_translation": ["product_category_name", "product_category_name_english"],
}

# Tables whose text may hold line breaks inside quoted fields.
FREE_TEXT_TABLES = frozenset({"order_reviews"})


def raw_schema(table: str) -> T.StructType:
    """The all-text schema of a raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def raw_path(source: str, table: str) -> str:
    return f"{source.rstrip('/')}/raw_{table}.parquet"


def read_raw(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one raw table from a raw-layer folder, with its declared columns."""
    return spark.read.schema(raw_schema(table)).parquet(raw_path(source, table))


class RawTables:
    """Lazy access to the nine raw tables of one folder, e.g. ``RawTables(spark, path).order_items``."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = source

    def __getattr__(self, table: str) -> DataFrame:
        if table not in RAW_COLUMNS:
            raise AttributeError(table)
        return read_raw(self.spark, self.source, table)

    def all(self) -> dict[str, DataFrame]:
        return {t: read_raw(self.spark, self.source, t) for t in RAW_COLUMNS}
