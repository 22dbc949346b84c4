"""Queries over the page-view star schema (fact, page and device tables).

Every function takes DataFrames and returns a lazy DataFrame; nothing runs
until the caller acts. Repeated copies of a view (same id) count once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.functions import equals_ignore_case, format_datetime, shift_days, shift_seconds, timestamp_literal
from pageflow.operators.counting import count_distinct_values, distinct_pairs
from pageflow.operators.dedupe import distinct_by
from pageflow.operators.lookups import broadcast_top, page_urls, with_device_name
from pageflow.operators.numbering import max_before
from pageflow.operators.ranking import top_k, top_k_per_group, with_position
from pageflow.schemas import FACT_COLUMNS, UINT32_MAX

TimeBound = str | _dt.datetime

DEFAULT_COUNTRY = "UA"
DEFAULT_RANGE = ("2025-09-15 00:00:00", "2025-09-18 23:59:59")
MONTH_RANGE = ("2025-09-01 00:00:00", "2025-09-30 23:59:59")


def in_time_range(col: str, lo: TimeBound, hi: TimeBound):
    """lo <= col <= hi, both ends included; pushed into the Parquet scan."""
    return (F.col(col) >= timestamp_literal(lo)) & (F.col(col) <= timestamp_literal(hi))


def filter_country_time_range(fact: DataFrame, country: str = DEFAULT_COUNTRY,
                              lo: TimeBound = DEFAULT_RANGE[0],
                              hi: TimeBound = DEFAULT_RANGE[1]) -> DataFrame:
    """Views of one country (ignoring case) inside an inclusive time range,
    one row per id. Both predicates reach the scan, so a table clustered by
    country and time reads only the matching files and row groups."""
    kept = fact.where(equals_ignore_case("country", country) & in_time_range("created_at", lo, hi))
    return distinct_by(kept, ["id"]).select(*FACT_COLUMNS)


def distinct_page_users(fact: DataFrame) -> DataFrame:
    """Distinct (page_id, user_id) pairs; NULL user is one value of its own."""
    return distinct_pairs(fact, ["page_id"], "user_id")


def unique_users_by_page(fact: DataFrame) -> DataFrame:
    """Distinct visitors per page, all anonymous views counting as one visitor."""
    return count_distinct_values(fact, ["page_id"], "user_id", "unique_users", nulls_as_one=True)


def top_pages(fact: DataFrame, pages: DataFrame, country: str = DEFAULT_COUNTRY,
              lo: TimeBound = DEFAULT_RANGE[0], hi: TimeBound = DEFAULT_RANGE[1],
              k: int = 5, count_anonymous: bool = True) -> DataFrame:
    """Top ``k`` pages by distinct visitors for one country and time range.

    Filter at the scan, reduce to distinct (page, user) pairs, count per page,
    keep the best ``k`` (ties by page id), and only then look the URLs up for
    those ``k`` pages. A ranked page missing from the page table is dropped
    and not replaced.
    """
    views = fact.where(equals_ignore_case("country", country)
                       & in_time_range("created_at", lo, hi))
    counts = count_distinct_values(views, ["page_id"], "user_id", "unique_users",
                                   nulls_as_one=count_anonymous)
    ranked = top_k(counts, k, [F.desc("unique_users"), F.asc("page_id")])
    return (broadcast_top(ranked, k).join(page_urls(pages), "page_id")
            .select("page_id", "url", "unique_users", "rank").orderBy("rank"))


def top_pages_by_views(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages with the most views (distinct ids), ties by page id."""
    views = count_distinct_values(fact, ["page_id"], "id", "views", nulls_as_one=False)
    return (top_k(views, k, [F.desc("views"), F.asc("page_id")])
            .select("page_id", "views", "rank").orderBy("rank"))


def top_pages_per_country(fact: DataFrame, pages: DataFrame, lo: TimeBound = MONTH_RANGE[0],
                          hi: TimeBound = MONTH_RANGE[1], k: int = 5) -> DataFrame:
    """Top ``k`` pages by distinct visitors within every (upper-cased) country."""
    views = (fact.where(in_time_range("created_at", lo, hi))
             .select(F.upper("country").alias("country"), "page_id", "user_id"))
    counts = count_distinct_values(views, ["country", "page_id"], "user_id", "unique_users",
                                   nulls_as_one=True)
    ranked = top_k_per_group(counts, ["country"], k, [F.desc("unique_users"), F.asc("page_id")])
    return (ranked.join(page_urls(pages), "page_id", "left")
            .select("country", "page_id", "url", "unique_users", "rank"))


def top_pages_by_device(fact: DataFrame, pages: DataFrame, devices: DataFrame,
                        lo: TimeBound = MONTH_RANGE[0], hi: TimeBound = MONTH_RANGE[1],
                        k: int = 5) -> DataFrame:
    """Top ``k`` pages by distinct visitors for each device name (NULL is a group)."""
    views = with_device_name(
        fact.where(in_time_range("created_at", lo, hi)).select("device_id", "page_id", "user_id"),
        devices)
    counts = count_distinct_values(views, ["device_name", "page_id"], "user_id", "unique_users",
                                   nulls_as_one=True)
    ranked = top_k_per_group(counts, ["device_name"], k,
                             [F.desc("unique_users"), F.asc("page_id")])
    return (ranked.join(page_urls(pages), "page_id", "left")
            .select("device_name", "page_id", "url", "unique_users", "rank"))


def daily_unique_users_by_page(fact: DataFrame) -> DataFrame:
    """Per (day, page): views (distinct ids) and distinct visitors, anonymous as one."""
    views = distinct_by(fact.select("id", "page_id", "user_id", "created_at"), ["id"])
    day = F.to_date("created_at").alias("day")
    return (views.groupBy(day, "page_id")
            .agg(F.count(F.lit(1)).alias("views"),
                 (F.count_distinct("user_id")
                  + F.max(F.when(F.col("user_id").isNull(), 1).otherwise(0))).alias("unique_users"))
            .select("day", "page_id", "views", "unique_users"))


def page_traffic_summary(fact: DataFrame, pages: DataFrame) -> DataFrame:
    """Per page: views, known visitors, anonymous views and total valid duration."""
    views = distinct_by(fact.select("id", "page_id", "user_id", "duration_ms"), ["id"])
    valid_duration = F.when(F.col("duration_ms").between(0, UINT32_MAX), F.col("duration_ms"))
    summary = views.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("known_users"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_views"),
        F.coalesce(F.sum(valid_duration), F.lit(0)).cast("bigint").alias("duration_total_ms"))
    return (summary.join(page_urls(pages), "page_id", "left")
            .select("page_id", "url", "views", "known_users", "anonymous_views",
                    "duration_total_ms"))


def views_by_country_device(fact: DataFrame, devices: DataFrame) -> DataFrame:
    """Views (distinct ids) and distinct known visitors per country and device."""
    views = with_device_name(
        fact.select("id", F.upper("country").alias("country"), "device_id", "user_id"), devices)
    return (views.groupBy("country", "device_name")
            .agg(F.count_distinct("id").alias("views"),
                 F.count_distinct("user_id").alias("known_users")))


def sort_recent_first(fact: DataFrame) -> DataFrame:
    """All views, one per id, numbered newest first (ties by id)."""
    views = distinct_by(fact.select(*FACT_COLUMNS), ["id"])
    return with_position(views, [F.desc("created_at"), F.asc("id")])


def event_details(fact: DataFrame, pages: DataFrame, devices: DataFrame) -> DataFrame:
    """Every view of an existing page with its URL, hash and device name,
    numbered newest first (ties by id)."""
    views = distinct_by(fact.select(*FACT_COLUMNS), ["id"])
    page = pages.select(F.col("id").alias("page_id"), "url_text", "url_hash")
    enriched = with_device_name(views.join(page, "page_id"), devices)
    rows = enriched.select(
        F.col("id").alias("event_id"), "user_id", "url_text", "url_hash", "country",
        "device_name", F.col("created_at").alias("event_time"), "duration_ms")
    return with_position(rows, [F.desc("event_time"), F.asc("event_id")])


def export_flat_pageviews(fact: DataFrame, pages: DataFrame, devices: DataFrame) -> DataFrame:
    """Star schema back to flat log rows: URL text, device name and text time."""
    views = distinct_by(fact.select(*FACT_COLUMNS), ["id"])
    enriched = with_device_name(views.join(page_urls(pages), "page_id"), devices)
    return enriched.select(
        "id", "user_id", "url", "country", F.col("device_name").alias("device"),
        format_datetime("created_at").alias("created_at"), "duration_ms")


def shifted_times(fact: DataFrame, seconds: int = 259_200, days: int = -10) -> DataFrame:
    """Each view's time as stored, and as text in the flat log's format after adding
    ``seconds`` or calendar ``days``."""
    return fact.select("id", "created_at").distinct().select(
        "id", "created_at", format_datetime(shift_seconds("created_at", seconds)).alias("seconds_text"),
        format_datetime(shift_days("created_at", days)).alias("days_text"))


def filter_country(fact: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Views of one country (ignoring case) at any time, one row per id."""
    return distinct_by(fact.where(equals_ignore_case("country", country)).select(*FACT_COLUMNS),
                       ["id"])


def filter_time_range(fact: DataFrame, lo: TimeBound = DEFAULT_RANGE[0],
                      hi: TimeBound = DEFAULT_RANGE[1]) -> DataFrame:
    """Views inside an inclusive time range, one row per id."""
    return distinct_by(fact.where(in_time_range("created_at", lo, hi)).select(*FACT_COLUMNS), ["id"])


def views_with_pages(fact: DataFrame, pages: DataFrame) -> DataFrame:
    """Every view of an existing page with its URL text and hash (inner join)."""
    views = distinct_by(fact.select("id", "page_id"), ["id"])
    page = pages.select(F.col("id").alias("page_id"), "url_text", "url_hash")
    return views.join(page, "page_id").select("id", "page_id", "url_text", "url_hash")


def views_with_devices(fact: DataFrame, devices: DataFrame) -> DataFrame:
    """Every view with its device name; NULL or unknown device ids keep the row."""
    views = distinct_by(fact.select("id", "device_id"), ["id"])
    return with_device_name(views, devices).select("id", "device_id", "device_name")


def user_activity_summary(fact: DataFrame) -> DataFrame:
    """Per known visitor: views (distinct ids), distinct pages, first and last view.

    Counts are combined on the map side, and the distinct pages are counted
    on (user, page) pairs, so a visitor with a large share of all views is
    spread over many tasks."""
    views = distinct_by(fact.select("id", "user_id", "page_id", "created_at")
                        .where(F.col("user_id").isNotNull()), ["id"])
    return views.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("page_id").alias("pages"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))


LATE_AFTER_SECONDS = 3600


def late_pageviews(fact: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Views logged late: their time lies more than ``late_after_seconds`` before
    the latest time among all views with a smaller id (ids follow log order).

    The running maximum is computed per range partition of ids, with the
    maxima of earlier partitions carried in, so no task sees more than one
    partition's rows."""
    views = distinct_by(fact.select("id", "created_at"), ["id"])
    with_latest = max_before(views, "id", "created_at", "latest_before")
    lag = F.timestamp_diff("SECOND", F.col("created_at"), F.col("latest_before"))
    return (with_latest.withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > late_after_seconds)
            .select("id", "created_at", "latest_before", "lag_seconds"))
