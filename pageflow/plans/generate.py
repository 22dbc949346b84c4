"""Seeded page-view generators for load tests.

Each value is drawn uniformly from lo..hi (ends included) as
``lo + h % (hi - lo + 1)``, where ``h`` is the first 8 hex digits of
``md5('<seed>:<field>:<row number>')``. Draws depend only on the seed, the field
and the row number, so they do not depend on partitioning, and ``spark.range``
spreads the rows over all executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions import format_datetime, shift_days, shift_seconds, timestamp_literal

# Value ranges of the flat-table loader.
RAW_USERS = (1, 50)
RAW_PRODUCTS = (1, 100)
RAW_COUNTRIES = ["UA", "PL", "US"]
RAW_DEVICES = ["desktop", "mobile"]
RAW_START = "2025-09-15 00:00:00"
RAW_SPAN_SECONDS = 259200
RAW_DURATION = (50, 2000)

# Value ranges of the fact-table loader.
FACT_USERS = (1, 20)
FACT_PAGES = (1, 10)
FACT_COUNTRIES = ["UA", "PL", "DE", "FR"]
FACT_DEVICES = (1, 4)
FACT_DAYS_BACK = 10
FACT_DURATION = (100, 1000)


def uniform(seed: int, field: str, row: Column, lo: int, hi: int) -> Column:
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(field), row.cast("string"))
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return F.lit(lo) + h % F.lit(hi - lo + 1)


def pick(seed: int, field: str, row: Column, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]),
                        uniform(seed, field, row, 1, len(values)).cast("int"))


def generate_raw_pageviews(spark: SparkSession, n: int, seed: int, start_id: int = 0) -> DataFrame:
    """``n`` flat-log rows with ids start_id+1 .. start_id+n."""
    row = F.col("id")
    return spark.range(1, n + 1).select(
        (row + start_id).alias("id"),
        uniform(seed, "user_id", row, *RAW_USERS).alias("user_id"),
        F.concat(F.lit("/product/"), uniform(seed, "url", row, *RAW_PRODUCTS).cast("string"))
        .alias("url"),
        pick(seed, "country", row, RAW_COUNTRIES).alias("country"),
        pick(seed, "device", row, RAW_DEVICES).alias("device"),
        format_datetime(shift_seconds(timestamp_literal(RAW_START),
                                      uniform(seed, "created_at", row, 0, RAW_SPAN_SECONDS)))
        .alias("created_at"),
        uniform(seed, "duration_ms", row, *RAW_DURATION).alias("duration_ms"))


def generate_pageview_events(spark: SparkSession, n: int, seed: int, as_of: str,
                             start_id: int = 0) -> DataFrame:
    """``n`` fact rows with ids start_id+1 .. start_id+n, times up to 10 whole
    days before ``as_of``."""
    row = F.col("id")
    return spark.range(1, n + 1).select(
        (row + start_id).alias("id"),
        uniform(seed, "user_id", row, *FACT_USERS).alias("user_id"),
        uniform(seed, "page_id", row, *FACT_PAGES).alias("page_id"),
        pick(seed, "country", row, FACT_COUNTRIES).alias("country"),
        uniform(seed, "device_id", row, *FACT_DEVICES).cast("smallint").alias("device_id"),
        shift_days(timestamp_literal(as_of), -uniform(seed, "created_at", row, 0, FACT_DAYS_BACK))
        .alias("created_at"),
        uniform(seed, "duration_ms", row, *FACT_DURATION).alias("duration_ms"))
