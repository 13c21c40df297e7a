"""Fixed schemas of the raw and derived tables.

Raw sheets are read with an explicit schema so that distributor IDs stay
text and no type is ever inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source headers of one workbook sheet, in export order.
RAW_SHEET_SCHEMA = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("country", T.StringType()),
])

# Late-delivered lines: two delivery columns, then the eight sheet columns.
LATE_LINES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    *RAW_SHEET_SCHEMA.fields,
])

# Source header -> canonical column name.
SOURCE_TO_CANONICAL = {
    "invoice": "invoice_no",
    "stock_code": "stock_code",
    "description": "description",
    "quantity": "quantity",
    "invoice_date": "invoice_date",
    "price": "unit_price",
    "customer_id": "distributor_id",
    "country": "country",
}

RAW_COLUMNS = list(SOURCE_TO_CANONICAL.values())

ORDER_LINE_COLUMNS = [
    "invoice_no", "distributor_id", "stock_code", "description", "quantity",
    "invoice_date", "unit_price", "country", "line_revenue",
]

DISTRIBUTOR_COLUMNS = [
    "distributor_id", "country", "first_seen_date", "last_seen_date",
    "total_orders", "total_revenue",
]

REGISTRY_SCHEMA = T.StructType([
    T.StructField("distributor_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("first_seen_date", T.DateType()),
    T.StructField("last_seen_date", T.DateType()),
    T.StructField("total_orders", T.IntegerType()),
    T.StructField("total_revenue", T.DecimalType(12, 2)),
    T.StructField("created_at", T.TimestampType()),
])

FEATURE_COLUMNS = [
    "distributor_id", "recency_days", "frequency", "monetary", "avg_order_value",
    "order_gap_std", "avg_order_gap_days", "unique_skus", "product_categories",
    "spend_last_90d", "spend_prev_90d", "spend_trend_pct", "first_order_date",
    "last_order_date", "customer_lifespan_days", "churned",
]

FEATURE_STORE_COLUMNS = [
    "distributor_id", "recency_days", "frequency", "monetary", "avg_order_value",
    "order_gap_std", "avg_order_gap_days", "unique_skus", "product_categories",
    "spend_last_90d", "spend_prev_90d", "spend_trend_pct", "customer_lifespan_days",
    "r_score", "f_score", "m_score", "rfm_total_score", "rfm_segment", "churned",
]

# Model inputs, in the fixed order the classifiers expect.
MODEL_FEATURES = [
    "frequency", "monetary", "avg_order_value", "order_gap_std", "avg_order_gap_days",
    "unique_skus", "product_categories", "spend_trend_pct", "customer_lifespan_days",
    "f_score", "m_score",
]

# Skewed columns clipped to their interquartile fences before modelling.
CAPPED_FEATURES = [
    "monetary", "avg_order_value", "frequency", "unique_skus",
    "customer_lifespan_days", "spend_trend_pct",
]
