"""Jobs over the star schema: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageflow.plans import pageviews as pv
from pageflow.sources.tables import read_table


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pageview_fact")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_dim")


def _devices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_lookup")


def top_pages(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 pages by distinct visitors (anonymous as one) for UA, 15-18 Sep 2025."""
    return pv.top_pages(_fact(spark, root), _pages(spark, root))


TOP_PAGES_SQL = """
WITH pairs AS (
  SELECT DISTINCT page_id, user_id FROM pageview_fact
  WHERE lower(country) = 'ua'
    AND created_at BETWEEN TIMESTAMP '2025-09-15 00:00:00' AND TIMESTAMP '2025-09-18 23:59:59'),
counted AS (SELECT page_id, count(*) AS unique_users FROM pairs GROUP BY page_id),
ranked AS (
  SELECT page_id, unique_users,
         row_number() OVER (ORDER BY unique_users DESC, page_id) AS rank
  FROM counted QUALIFY rank <= 5)
SELECT r.page_id, p.url_text AS url, r.unique_users, CAST(r.rank AS INTEGER) AS rank
FROM ranked r JOIN page_dim p ON p.id = r.page_id
"""


def filter_country_time_range(spark: SparkSession, root: str) -> DataFrame:
    """UA views from 15 to 18 Sep 2025, one row per id."""
    return pv.filter_country_time_range(_fact(spark, root))


FILTER_COUNTRY_TIME_RANGE_SQL = """
SELECT DISTINCT id, user_id, page_id, country, device_id, created_at, duration_ms
FROM pageview_fact
WHERE lower(country) = 'ua'
  AND created_at BETWEEN TIMESTAMP '2025-09-15 00:00:00' AND TIMESTAMP '2025-09-18 23:59:59'
"""


def distinct_page_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (page, visitor) pairs, anonymous as one visitor."""
    return pv.distinct_page_users(_fact(spark, root))


DISTINCT_PAGE_USERS_SQL = "SELECT DISTINCT page_id, user_id FROM pageview_fact"


def unique_users_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per page, anonymous views as one."""
    return pv.unique_users_by_page(_fact(spark, root))


UNIQUE_USERS_BY_PAGE_SQL = """
SELECT page_id, count(*) AS unique_users
FROM (SELECT DISTINCT page_id, user_id FROM pageview_fact) GROUP BY page_id
"""


def top_pages_by_views(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most viewed pages over the whole fact table."""
    return pv.top_pages_by_views(_fact(spark, root))


TOP_PAGES_BY_VIEWS_SQL = """
SELECT page_id, views, CAST(rank AS INTEGER) AS rank FROM (
  SELECT page_id, count(DISTINCT id) AS views,
         row_number() OVER (ORDER BY count(DISTINCT id) DESC, page_id) AS rank
  FROM pageview_fact GROUP BY page_id) WHERE rank <= 10
"""


def top_pages_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 pages of every country over September 2025."""
    return pv.top_pages_per_country(_fact(spark, root), _pages(spark, root))


TOP_PAGES_PER_COUNTRY_SQL = """
WITH pairs AS (
  SELECT DISTINCT upper(country) AS country, page_id, user_id FROM pageview_fact
  WHERE created_at BETWEEN TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-09-30 23:59:59'),
counted AS (SELECT country, page_id, count(*) AS unique_users FROM pairs GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY unique_users DESC, page_id) AS rank
  FROM counted QUALIFY rank <= 5)
SELECT r.country, r.page_id, p.url_text AS url, r.unique_users, CAST(r.rank AS INTEGER) AS rank
FROM ranked r LEFT JOIN page_dim p ON p.id = r.page_id
"""


def top_pages_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 pages of every device name over September 2025."""
    return pv.top_pages_by_device(_fact(spark, root), _pages(spark, root), _devices(spark, root))


TOP_PAGES_BY_DEVICE_SQL = """
WITH pairs AS (
  SELECT DISTINCT d.name AS device_name, f.page_id, f.user_id
  FROM pageview_fact f LEFT JOIN device_lookup d ON d.id = f.device_id
  WHERE f.created_at BETWEEN TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-09-30 23:59:59'),
counted AS (SELECT device_name, page_id, count(*) AS unique_users FROM pairs GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_name ORDER BY unique_users DESC, page_id) AS rank
  FROM counted QUALIFY rank <= 5)
SELECT r.device_name, r.page_id, p.url_text AS url, r.unique_users, CAST(r.rank AS INTEGER) AS rank
FROM ranked r LEFT JOIN page_dim p ON p.id = r.page_id
"""


def daily_unique_users_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Per day and page: views and distinct visitors."""
    return pv.daily_unique_users_by_page(_fact(spark, root))


DAILY_UNIQUE_USERS_BY_PAGE_SQL = """
SELECT CAST(created_at AS DATE) AS day, page_id, count(DISTINCT id) AS views,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS unique_users
FROM pageview_fact GROUP BY 1, 2
"""


def page_traffic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per page: views, known visitors, anonymous views, total duration."""
    return pv.page_traffic_summary(_fact(spark, root), _pages(spark, root))


PAGE_TRAFFIC_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT id, page_id, user_id, duration_ms FROM pageview_fact)
SELECT v.page_id, p.url_text AS url, count(*) AS views, count(DISTINCT v.user_id) AS known_users,
       count(*) FILTER (WHERE v.user_id IS NULL) AS anonymous_views,
       CAST(coalesce(sum(v.duration_ms) FILTER (WHERE v.duration_ms BETWEEN 0 AND 4294967295), 0)
            AS BIGINT) AS duration_total_ms
FROM v LEFT JOIN page_dim p ON p.id = v.page_id
GROUP BY v.page_id, p.url_text
"""


def views_by_country_device(spark: SparkSession, root: str) -> DataFrame:
    """Views and distinct known visitors per country and device."""
    return pv.views_by_country_device(_fact(spark, root), _devices(spark, root))


VIEWS_BY_COUNTRY_DEVICE_SQL = """
SELECT upper(f.country) AS country, d.name AS device_name, count(DISTINCT f.id) AS views,
       count(DISTINCT f.user_id) AS known_users
FROM pageview_fact f LEFT JOIN device_lookup d ON d.id = f.device_id
GROUP BY 1, 2
"""


def sort_recent_first(spark: SparkSession, root: str) -> DataFrame:
    """All views, one per id, numbered newest first."""
    return pv.sort_recent_first(_fact(spark, root))


SORT_RECENT_FIRST_SQL = """
SELECT *, row_number() OVER (ORDER BY created_at DESC, id) AS position
FROM (SELECT DISTINCT id, user_id, page_id, country, device_id, created_at, duration_ms
      FROM pageview_fact)
"""


def event_details(spark: SparkSession, root: str) -> DataFrame:
    """Every view with URL, hash and device name, numbered newest first."""
    return pv.event_details(_fact(spark, root), _pages(spark, root), _devices(spark, root))


EVENT_DETAILS_SQL = """
SELECT f.id AS event_id, f.user_id, p.url_text, p.url_hash, f.country, d.name AS device_name,
       f.created_at AS event_time, f.duration_ms,
       row_number() OVER (ORDER BY f.created_at DESC, f.id) AS position
FROM (SELECT DISTINCT id, user_id, page_id, country, device_id, created_at, duration_ms
      FROM pageview_fact) f
JOIN page_dim p ON p.id = f.page_id
LEFT JOIN device_lookup d ON d.id = f.device_id
"""


def filter_country(spark: SparkSession, root: str) -> DataFrame:
    """UA views at any time, one row per id."""
    return pv.filter_country(_fact(spark, root))


FILTER_COUNTRY_SQL = """
SELECT DISTINCT id, user_id, page_id, country, device_id, created_at, duration_ms
FROM pageview_fact WHERE lower(country) = 'ua'
"""


def filter_time_range(spark: SparkSession, root: str) -> DataFrame:
    """Views from 15 to 18 Sep 2025, one row per id."""
    return pv.filter_time_range(_fact(spark, root))


FILTER_TIME_RANGE_SQL = """
SELECT DISTINCT id, user_id, page_id, country, device_id, created_at, duration_ms
FROM pageview_fact
WHERE created_at BETWEEN TIMESTAMP '2025-09-15 00:00:00' AND TIMESTAMP '2025-09-18 23:59:59'
"""


def join_pages(spark: SparkSession, root: str) -> DataFrame:
    """Views of existing pages with URL text and hash."""
    return pv.views_with_pages(_fact(spark, root), _pages(spark, root))


JOIN_PAGES_SQL = """
SELECT DISTINCT f.id, f.page_id, p.url_text, p.url_hash
FROM pageview_fact f JOIN page_dim p ON p.id = f.page_id
"""


def left_join_devices(spark: SparkSession, root: str) -> DataFrame:
    """Every view with its device name, NULL for NULL or unknown device ids."""
    return pv.views_with_devices(_fact(spark, root), _devices(spark, root))


LEFT_JOIN_DEVICES_SQL = """
SELECT DISTINCT f.id, f.device_id, d.name AS device_name
FROM pageview_fact f LEFT JOIN device_lookup d ON d.id = f.device_id
"""


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per known visitor: views, distinct pages, first and last view."""
    return pv.user_activity_summary(_fact(spark, root))


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS views, count(DISTINCT page_id) AS pages,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM (SELECT DISTINCT id, user_id, page_id, created_at FROM pageview_fact WHERE user_id IS NOT NULL)
GROUP BY user_id
"""


def late_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Views logged more than an hour behind the latest earlier view."""
    return pv.late_pageviews(_fact(spark, root))


LATE_PAGEVIEWS_SQL = """
SELECT id, created_at, latest_before,
       CAST(date_diff('second', created_at, latest_before) AS BIGINT) AS lag_seconds
FROM (SELECT id, created_at,
             max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS latest_before
      FROM (SELECT DISTINCT id, created_at FROM pageview_fact))
WHERE date_diff('second', created_at, latest_before) > 3600
"""


def shift_format_datetime(spark: SparkSession, root: str) -> DataFrame:
    """View times three days later and ten days earlier, as text."""
    return pv.shifted_times(read_table(spark, root, "pageview_fact"))


SHIFT_FORMAT_DATETIME_SQL = """
SELECT DISTINCT id, created_at, strftime(created_at + INTERVAL 259200 SECOND, '%Y-%m-%d %H:%M:%S') AS seconds_text,
       strftime(created_at - INTERVAL 10 DAY, '%Y-%m-%d %H:%M:%S') AS days_text
FROM pageview_fact
"""
