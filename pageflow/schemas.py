"""Declared schemas of the page-view and order tables, and their column rules."""

from __future__ import annotations

from pyspark.sql import types as T

UINT32_MAX = 4294967295
UINT8_MAX = 255
URL_MAX_CHARS = 1024

RAW_PAGEVIEW = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
])

PAGEVIEW_FACT = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("page_id", T.LongType(), False),
    T.StructField("country", T.StringType(), False),
    T.StructField("device_id", T.ShortType()),
    T.StructField("created_at", T.TimestampNTZType(), False),
    T.StructField("duration_ms", T.LongType()),
])

PAGE_DIM = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("url_hash", T.StringType(), False),
    T.StructField("url_text", T.StringType(), False),
    T.StructField("created_at", T.TimestampNTZType()),
])

DEVICE_LOOKUP = T.StructType([
    T.StructField("id", T.ShortType(), False),
    T.StructField("name", T.StringType(), False),
])

PAGEVIEW_BATCH = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("row_no", T.IntegerType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("device_id", T.ShortType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("duration_ms", T.LongType()),
])

PAYMENT = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_name", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("status", T.StringType()),
])

PAGEVIEW_LINE = T.StructType([
    T.StructField("load_id", T.LongType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), False),
])

PAGE_STATS_SEGMENT = T.StructType([
    T.StructField("segment_no", T.LongType(), False),
    T.StructField("page_id", T.LongType(), False),
    T.StructField("views", T.LongType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("mean_duration_ms", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "raw_pageview": RAW_PAGEVIEW,
    "pageview_fact": PAGEVIEW_FACT,
    "page_dim": PAGE_DIM,
    "device_lookup": DEVICE_LOOKUP,
    "pageview_batch": PAGEVIEW_BATCH,
    "payment": PAYMENT,
    "pageview_line": PAGEVIEW_LINE,
    "page_stats_segment": PAGE_STATS_SEGMENT,
}

FACT_COLUMNS = [f.name for f in PAGEVIEW_FACT.fields]
RAW_COLUMNS = [f.name for f in RAW_PAGEVIEW.fields]

# The fixed device names, by id.
DEVICE_NAMES = [(1, "desktop"), (2, "mobile"), (3, "tablet"), (4, "other")]
OTHER_DEVICE_ID = 4
