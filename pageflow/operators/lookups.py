"""Joins to the page and device dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The device table is a TINYINT-keyed lookup, so at most 256 rows are legal.
DEVICE_BROADCAST_LIMIT = 256


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has no more than ``rows`` rows (reads at most rows+1)."""
    return df.limit(rows + 1).count() <= rows


def bounded_broadcast(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast hint for a side whose row count has been checked; a larger side
    is left to Catalyst and adaptive execution (sort-merge or shuffled hash)."""
    return F.broadcast(df) if has_at_most(df, rows) else df


# A winner is a few dozen bytes, so this many are safe to send to every task.
TOP_BROADCAST_LIMIT = 100_000


def broadcast_top(winners: DataFrame, k: int) -> DataFrame:
    """Broadcast hint for the ``k`` rows of a top-k; a large k is left to Catalyst."""
    return F.broadcast(winners) if k <= TOP_BROADCAST_LIMIT else winners


def device_names(devices: DataFrame) -> DataFrame:
    """(device_id, device_name) ready for a left join, broadcast when bounded."""
    lookup = devices.select(F.col("id").alias("device_id"), F.col("name").alias("device_name"))
    return bounded_broadcast(lookup, DEVICE_BROADCAST_LIMIT)


def with_device_name(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``device_name``; NULL or unknown device ids keep their row with NULL."""
    return df.join(device_names(devices), "device_id", "left")


def page_urls(pages: DataFrame) -> DataFrame:
    """(page_id, url) from the page dimension."""
    return pages.select(F.col("id").alias("page_id"), F.col("url_text").alias("url"))
