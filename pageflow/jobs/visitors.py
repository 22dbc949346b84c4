"""Visitor and site-section reports: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageflow.plans import sections, visitors
from pageflow.sources.tables import read_table


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of known visitors, ended by 30 minutes without a view."""
    return visitors.visitor_sessions(read_table(spark, root, "pageview_fact"))


VISITOR_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT id, user_id, created_at, page_id FROM pageview_fact WHERE user_id IS NOT NULL),
s AS (SELECT *, CASE WHEN created_at <= lag(created_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY created_at, id) AS session_no FROM s)
SELECT user_id, session_no::BIGINT AS session_no, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS views, first(page_id ORDER BY created_at, id) AS entry_page_id,
       last(page_id ORDER BY created_at, id) AS exit_page_id
FROM n GROUP BY user_id, session_no
"""


def checkout_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Known visitors who get from a product page to the cart and on to the checkout."""
    return visitors.checkout_funnel(read_table(spark, root, "pageview_fact"), read_table(spark, root, "page_dim"))


CHECKOUT_FUNNEL_SQL = """
WITH p AS (SELECT id, split_part(url_text, '?', 1) AS path FROM page_dim),
v AS (SELECT f.user_id, {'t': f.created_at, 'id': f.id} AS seen, p.path
      FROM pageview_fact f JOIN p ON p.id = f.page_id WHERE f.user_id IS NOT NULL),
a AS (SELECT user_id, min(seen) AS seen FROM v WHERE starts_with(path, '/product/') GROUP BY user_id),
b AS (SELECT v.user_id, min(v.seen) AS seen FROM v JOIN a USING (user_id) WHERE path = '/cart' AND v.seen > a.seen GROUP BY 1),
c AS (SELECT v.user_id, min(v.seen) AS seen FROM v JOIN b USING (user_id) WHERE path = '/checkout' AND v.seen > b.seen GROUP BY 1)
SELECT 1 AS step_no, 'product' AS step, count(*) AS visitors FROM a
UNION ALL SELECT 2, 'cart', count(*) FROM b UNION ALL SELECT 3, 'checkout', count(*) FROM c
"""


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Known visitors seen again, by day of first visit and days since."""
    return visitors.visitor_retention(read_table(spark, root, "pageview_fact"))


VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day FROM pageview_fact WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id)
SELECT f.first_day, CAST(d.day - f.first_day AS INT) AS days_later, count(*) AS visitors,
       (SELECT count(*) FROM f g WHERE g.first_day = f.first_day) AS cohort_size
FROM d JOIN f USING (user_id) GROUP BY 1, 2
"""


def active_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Known visitors active on each day, within 7 days and within 30 days."""
    return visitors.active_visitors(read_table(spark, root, "pageview_fact"))


ACTIVE_VISITORS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day FROM pageview_fact WHERE user_id IS NOT NULL),
c AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT c.day, count(DISTINCT user_id) FILTER (WHERE d.day = c.day) AS active_1d,
       count(DISTINCT user_id) FILTER (WHERE d.day > c.day - 7) AS active_7d, count(DISTINCT user_id) AS active_30d
FROM c JOIN d ON d.day <= c.day AND d.day > c.day - 30 GROUP BY c.day
"""


def site_section_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Pages, views and known visitors of every level of the site's URL paths."""
    return sections.site_section_traffic(read_table(spark, root, "page_dim"), read_table(spark, root, "pageview_fact"))


SITE_SECTION_TRAFFIC_SQL = """
WITH p AS (SELECT id, list_filter(string_split(split_part(url_text, '?', 1), '/'), lambda x: x <> '') AS parts FROM page_dim),
s AS (SELECT id, n::INT AS depth, '/' || array_to_string(parts[1:n], '/') AS section
      FROM (SELECT id, parts, unnest(range(0, len(parts) + 1)) AS n FROM p))
SELECT s.section, s.depth, count(DISTINCT s.id) AS pages, count(DISTINCT f.id) AS views,
       count(DISTINCT f.user_id) AS known_users
FROM s LEFT JOIN pageview_fact f ON f.page_id = s.id GROUP BY 1, 2
"""
