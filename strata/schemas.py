"""Declared schemas of the stored datasets (no inference anywhere)."""

from pyspark.sql import types as T

S, L, D, TS, B, I = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BooleanType(), T.IntegerType()

LINE_SCHEMA = T.StructType([
    T.StructField("transaction_id", S),
    T.StructField("timestamp", TS),
    T.StructField("customer_id", S),
    T.StructField("customer_segment", S),
    T.StructField("customer_country", S),
    T.StructField("item_sku", S),
    T.StructField("item_qty", L),
    T.StructField("item_unit_price", D),
    T.StructField("meta_source_app", S),
    T.StructField("meta_ip_address", S),
    T.StructField("ingested_at", TS),
])
LINE_COLUMNS = LINE_SCHEMA.fieldNames()
LINE_KEY = ["transaction_id", "item_sku"]

DIM_SCHEMA = T.StructType([
    T.StructField("customer_sk", S),
    T.StructField("customer_id", S),
    T.StructField("segment", S),
    T.StructField("country", S),
    T.StructField("is_active", B),
    T.StructField("start_date", TS),
    T.StructField("end_date", TS),
])
DIM_COLUMNS = DIM_SCHEMA.fieldNames()

FACT_SCHEMA = T.StructType([
    T.StructField("sale_id", S),
    T.StructField("sale_date", T.DateType()),
    T.StructField("customer_id", S),
    T.StructField("region_id", L),
    T.StructField("customer_segment", S),
    T.StructField("product_sku", S),
    T.StructField("quantity", L),
    T.StructField("unit_price", D),
    T.StructField("total_amount", D),
    T.StructField("created_at", TS),
])

CHUNK_TABLE_SCHEMA = T.StructType([
    T.StructField("chunk_id", S),
    T.StructField("doc_id", S),
    T.StructField("source_uri", S),
    T.StructField("chunk_index", L),
    T.StructField("content", S),
    T.StructField("embedding", T.ArrayType(D)),
])

VECTOR_LOAD_SCHEMA = T.StructType([
    T.StructField("id", S),
    T.StructField("text", S),
    T.StructField("embedding", T.ArrayType(D)),
    T.StructField("metadata", S),
])

CHUNK_METADATA = T.StructType([
    T.StructField("source_uri", S),
    T.StructField("chunk_index", L),
    T.StructField("character_count", L),
])
