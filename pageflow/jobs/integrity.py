"""Integrity jobs: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pageflow.jobs.sqltext import FACT_RULES_SQL
from pageflow.jobs.workspace import warehouse_for, working_table
from pageflow.plans import integrity
from pageflow.schemas import DEVICE_LOOKUP, PAGE_DIM, PAGEVIEW_FACT
from pageflow.sinks.commit import replace_table
from pageflow.sources.tables import read_parquet, read_table


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """View ids carried by more than one row."""
    return integrity.check_unique(read_table(spark, root, "pageview_fact"))


CHECK_UNIQUE_SQL = """
SELECT id, count(*) AS copies FROM pageview_fact WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
"""


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    """Views whose page is not in the page table."""
    return integrity.check_foreign_key(read_table(spark, root, "pageview_fact"),
                                       read_table(spark, root, "page_dim"))


CHECK_FOREIGN_KEY_SQL = """
SELECT DISTINCT f.id, f.page_id FROM pageview_fact f
WHERE f.page_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM page_dim p WHERE p.id = f.page_id)
"""


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Views breaking a declared column rule, one row per (id, rule)."""
    return integrity.check_domains(read_table(spark, root, "pageview_fact"))


CHECK_DOMAINS_SQL = "\nUNION\n".join(
    f"SELECT id, '{rule}' AS rule FROM pageview_fact WHERE {cond}" for rule, cond in FACT_RULES_SQL)


def check_page_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose stored hash is not the MD5 of their URL."""
    return integrity.check_page_hashes(read_table(spark, root, "page_dim"))


CHECK_PAGE_HASHES_SQL = """
SELECT id, url_text, url_hash, md5(url_text) AS expected_hash FROM page_dim
WHERE url_hash IS DISTINCT FROM md5(url_text)
"""


def check_unique_url_hash(spark: SparkSession, root: str) -> DataFrame:
    """URL hashes carried by more than one page."""
    return integrity.check_unique_url_hash(read_table(spark, root, "page_dim"))


CHECK_UNIQUE_URL_HASH_SQL = """
SELECT url_hash, count(*) AS pages FROM page_dim WHERE url_hash IS NOT NULL
GROUP BY url_hash HAVING count(*) > 1
"""


def unused_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages no view refers to."""
    return integrity.unused_pages(read_table(spark, root, "page_dim"),
                                  read_table(spark, root, "pageview_fact"))


UNUSED_PAGES_SQL = """
SELECT id, url_text FROM page_dim p
WHERE NOT EXISTS (SELECT 1 FROM pageview_fact f WHERE f.page_id = p.id)
"""

# Pages the restricted delete is asked to remove when the caller names none.
DEFAULT_DELETE_PAGE_IDS = (1, 2, 3)


def delete_restrict_pages(spark: SparkSession, root: str,
                          page_ids: Iterable[int] = DEFAULT_DELETE_PAGE_IDS,
                          warehouse: str | None = None) -> DataFrame:
    """Delete the requested pages only if none has views; otherwise change nothing.

    The page table in ``warehouse`` is rewritten without the deleted pages when
    the delete goes ahead and left untouched when it is blocked.
    """
    wh = warehouse_for(spark, "delete-restrict-pages", warehouse)
    pages_path = working_table(spark, root, "page_dim", wh)
    pages = read_parquet(spark, pages_path, PAGE_DIM)
    fact = read_table(spark, root, "pageview_fact")
    decision = integrity.delete_restrict_plan(spark, pages, fact, page_ids)
    if decision.where("deleted").limit(1).count():
        kept = integrity.pages_after_delete(pages, decision).checkpoint(eager=True)
        replace_table(kept, pages_path)
    return decision


DELETE_RESTRICT_PAGES_SQL = """
WITH req AS (SELECT unnest([1, 2, 3])::BIGINT AS page_id),
s AS (
  SELECT r.page_id, EXISTS (SELECT 1 FROM page_dim p WHERE p.id = r.page_id) AS found,
         (SELECT count(DISTINCT f.id) FROM pageview_fact f WHERE f.page_id = r.page_id) AS views
  FROM req r)
SELECT page_id, found, views,
       found AND (SELECT coalesce(sum(views), 0) FROM s) = 0 AS deleted
FROM s
"""

# Device rows offered to the device table when the caller gives none, in order.
DEFAULT_DEVICE_CANDIDATES = ((1, "tv"), (5, "mobile"), (6, "tv"))


def insert_ignore_devices(spark: SparkSession, root: str,
                          candidates: Iterable[tuple[int, str]] = DEFAULT_DEVICE_CANDIDATES,
                          warehouse: str | None = None) -> DataFrame:
    """Add the candidate devices whose id and name are both new; existing rows win.

    The new device table replaces the one in ``warehouse``; running it again
    with the same candidates leaves the table as it is.
    """
    wh = warehouse_for(spark, "insert-ignore-devices", warehouse)
    path = working_table(spark, root, "device_lookup", wh)
    devices = read_parquet(spark, path, DEVICE_LOOKUP)
    rows = spark.createDataFrame([(int(i), str(n), seq) for seq, (i, n) in enumerate(candidates)],
                                 "id smallint, name string, seq int")
    after = integrity.insert_ignore_rows(devices, rows).checkpoint(eager=True)
    replace_table(after, path)
    return read_parquet(spark, path, DEVICE_LOOKUP)


INSERT_IGNORE_DEVICES_SQL = """
SELECT id, name FROM device_lookup
UNION ALL SELECT c.id::SMALLINT, c.name FROM (VALUES (1, 'tv', 0), (5, 'mobile', 1), (6, 'tv', 2))
  AS c(id, name, seq)
WHERE NOT EXISTS (SELECT 1 FROM device_lookup d WHERE d.id = c.id OR d.name = c.name)
  AND NOT EXISTS (SELECT 1 FROM (VALUES (1, 'tv', 0), (5, 'mobile', 1), (6, 'tv', 2)) AS e(id, name, seq)
                  WHERE e.seq < c.seq AND (e.id = c.id OR e.name = c.name)
                    AND NOT EXISTS (SELECT 1 FROM device_lookup d WHERE d.id = e.id OR d.name = e.name))
"""


def dedupe_pageview_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace the fact table by one row per view id; a second run changes nothing."""
    wh = warehouse_for(spark, "dedupe-pageview-fact", warehouse)
    path = working_table(spark, root, "pageview_fact", wh)
    deduped = integrity.dedupe_fact(read_parquet(spark, path, PAGEVIEW_FACT))
    replace_table(deduped, path)
    return read_parquet(spark, path, PAGEVIEW_FACT)


DEDUPE_PAGEVIEW_FACT_SQL = """
SELECT DISTINCT id, user_id, page_id, country, device_id, created_at, duration_ms FROM pageview_fact
"""
