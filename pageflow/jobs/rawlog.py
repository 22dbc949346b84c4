"""Jobs over the flat page-view log: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageflow.jobs.sqltext import text_time
from pageflow.plans import rawlog
from pageflow.sources.tables import read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_pageview")


def parse_datetime(spark: SparkSession, root: str) -> DataFrame:
    """The flat log's text times as timestamps, NULL for bad text."""
    return rawlog.parsed_times(_raw(spark, root))


PARSE_DATETIME_SQL = f"""
SELECT id, created_at, {text_time('created_at')} AS event_time
FROM (SELECT DISTINCT id, created_at FROM raw_pageview)
"""


def filter_time_range_text(spark: SparkSession, root: str) -> DataFrame:
    """Flat-log views with a text time from 14 to 16 Sep 2025."""
    return rawlog.filter_time_range_text(_raw(spark, root))


FILTER_TIME_RANGE_TEXT_SQL = f"""
SELECT DISTINCT id, user_id, url, country, device, duration_ms, event_time FROM (
  SELECT *, {text_time('created_at')} AS event_time FROM raw_pageview)
WHERE event_time BETWEEN TIMESTAMP '2025-09-14 00:00:00' AND TIMESTAMP '2025-09-16 23:59:59'
"""


def url_hash(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct URL of the flat log with its MD5 hash key."""
    return rawlog.url_hashes(_raw(spark, root))


URL_HASH_SQL = "SELECT DISTINCT url, md5(url) AS url_hash FROM raw_pageview WHERE url IS NOT NULL"


def unique_users_by_url(spark: SparkSession, root: str) -> DataFrame:
    """Distinct known visitors per URL of the flat log."""
    return rawlog.unique_users_by_url(_raw(spark, root))


UNIQUE_USERS_BY_URL_SQL = """
SELECT url, count(DISTINCT user_id) AS unique_users FROM raw_pageview GROUP BY url
"""


def top_pages_raw(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 URLs by distinct known visitors for UA, 14-16 Sep 2025, flat log."""
    return rawlog.top_pages_raw(_raw(spark, root))


TOP_PAGES_RAW_SQL = f"""
WITH v AS (
  SELECT url, user_id FROM (SELECT *, {text_time('created_at')} AS t FROM raw_pageview)
  WHERE lower(country) = 'ua'
    AND t BETWEEN TIMESTAMP '2025-09-14 00:00:00' AND TIMESTAMP '2025-09-16 23:59:59'),
c AS (SELECT url, count(DISTINCT user_id) AS unique_users FROM v GROUP BY url)
SELECT url, unique_users, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY unique_users DESC, url ASC NULLS LAST) AS rank FROM c)
WHERE rank <= 5
"""


def top_pages_raw_case_insensitive(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 URLs for UA, 14-16 Sep 2025, grouping URLs without regard to case."""
    return rawlog.top_pages_raw_case_insensitive(_raw(spark, root))


def compare_top_pages_models(spark: SparkSession, root: str) -> DataFrame:
    """Old and new per-URL visitor counts for UA, 14-18 Sep 2025."""
    return rawlog.compare_top_pages_models(_raw(spark, root))


COMPARE_TOP_PAGES_MODELS_SQL = f"""
WITH v AS (
  SELECT url, user_id FROM (SELECT *, {text_time('created_at')} AS t FROM raw_pageview)
  WHERE lower(country) = 'ua' AND url IS NOT NULL AND url <> ''
    AND t BETWEEN TIMESTAMP '2025-09-14 00:00:00' AND TIMESTAMP '2025-09-18 23:59:59')
SELECT url, count(DISTINCT user_id) AS legacy_users,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS star_users,
       bool_or(user_id IS NULL) AS has_anonymous
FROM v GROUP BY url
"""


TOP_PAGES_RAW_CASE_INSENSITIVE_SQL = f"""
WITH v AS (
  SELECT lower(url) AS url_key, url, user_id
  FROM (SELECT *, {text_time('created_at')} AS t FROM raw_pageview)
  WHERE lower(country) = 'ua'
    AND t BETWEEN TIMESTAMP '2025-09-14 00:00:00' AND TIMESTAMP '2025-09-16 23:59:59'),
c AS (SELECT url_key, min(url) AS url, count(DISTINCT user_id) AS unique_users FROM v GROUP BY url_key)
SELECT url, unique_users, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY unique_users DESC, url_key ASC NULLS LAST) AS rank FROM c)
WHERE rank <= 5
"""


def page_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When and in which log row each page's URL was first seen."""
    return rawlog.page_first_seen(read_table(spark, root, "raw_pageview"), read_table(spark, root, "page_dim"))


PAGE_FIRST_SEEN_SQL = f"""
WITH r AS (SELECT url, id, {text_time('created_at')} AS t FROM raw_pageview)
SELECT p.id AS page_id, p.url_text, f.x.id AS first_raw_id, f.x.t AS first_seen
FROM page_dim p LEFT JOIN (SELECT url, min({{'t': t, 'id': id}}) AS x FROM r WHERE t IS NOT NULL GROUP BY url) f
  ON f.url = p.url_text
"""
