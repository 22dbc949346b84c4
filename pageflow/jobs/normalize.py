"""Normalisation jobs: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageflow.jobs.sqltext import text_time
from pageflow.jobs.workspace import warehouse_for, working_table
from pageflow.operators.integrity import duplicate_keys
from pageflow.plans import normalize, pageviews
from pageflow.schemas import FACT_COLUMNS, PAGE_DIM, PAGEVIEW_FACT, RAW_PAGEVIEW
from pageflow.sinks import files
from pageflow.sinks.commit import (
    commit_per_key,
    commit_segment,
    commit_together,
    committed_segments,
    replace_table,
)
from pageflow.sources.tables import read_parquet, read_table, table_path

# Load time stamped on new pages when the caller gives none, so that reruns
# over the same tables give the same rows.
DEFAULT_AS_OF = "2025-10-01 00:00:00"


def encode_devices(spark: SparkSession, root: str) -> DataFrame:
    """The flat log's device text as device lookup ids."""
    return normalize.encode_devices(read_table(spark, root, "raw_pageview"),
                                    read_table(spark, root, "device_lookup"))


_CLEAN_DEVICE = "nullif(lower(regexp_replace(device, '^\\s+|\\s+$', '', 'g')), '')"

ENCODE_DEVICES_SQL = f"""
SELECT r.id, r.device,
       CAST(CASE WHEN r.c IS NULL THEN NULL ELSE coalesce(d.id, 4) END AS SMALLINT) AS device_id
FROM (SELECT DISTINCT id, device, {_CLEAN_DEVICE} AS c FROM raw_pageview) r
LEFT JOIN device_lookup d ON d.name = r.c
"""


def _assert_unique_hashes(pages: DataFrame) -> None:
    if duplicate_keys(pages.select("url_hash"), "url_hash").limit(1).count():
        raise RuntimeError("url_hash would no longer be unique")


def build_page_dim(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                   warehouse: str | None = None) -> DataFrame:
    """Merge the log's URLs into the page table, then swap the new table in."""
    wh = warehouse_for(spark, "build-page-dim", warehouse)
    path = working_table(spark, root, "page_dim", wh)
    pages = read_parquet(spark, path, PAGE_DIM)
    merged = normalize.build_page_dim(read_table(spark, root, "raw_pageview"), pages, as_of)
    merged = merged.checkpoint(eager=True)
    _assert_unique_hashes(merged)
    replace_table(merged, path)
    return read_parquet(spark, path, PAGE_DIM)


_USABLE = "url IS NOT NULL AND url <> '' AND length(url) <= 1024"

BUILD_PAGE_DIM_SQL = f"""
WITH n AS (SELECT DISTINCT url FROM raw_pageview
           WHERE {_USABLE} AND url NOT IN (SELECT url_text FROM page_dim))
SELECT id, url_hash, url_text, created_at FROM page_dim
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM page_dim) + row_number() OVER (ORDER BY url),
       md5(url), url, TIMESTAMP '{DEFAULT_AS_OF}' FROM n
"""

_BY_DAY = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("url_text", T.StringType()),
    T.StructField("url_hash", T.StringType()), T.StructField("first_day", T.DateType())])


def incremental_page_dim_by_day(spark: SparkSession, root: str,
                                warehouse: str | None = None) -> DataFrame:
    """Grow the page table one log day at a time, committing each day.

    The URLs that the table lacks are numbered in one distributed pass and written
    once; each day's pages then become visible in day order. A restart continues with
    the URLs still missing. A URL that turns up late for a day already committed gets
    the next free id and keeps its own first day.
    """
    wh = warehouse_for(spark, "incremental-page-dim", warehouse)
    target = table_path(wh, "page_dim_by_day")
    if not files.exists(spark, target):
        base = read_table(spark, root, "page_dim").select(
            "id", "url_text", "url_hash", F.lit(None).cast("date").alias("first_day"))
        commit_segment(base, target, "base")
    new_pages = normalize.incremental_new_pages(read_table(spark, root, "raw_pageview"),
                                                read_parquet(spark, target, _BY_DAY))
    new_pages = new_pages.checkpoint(eager=True)
    days = new_pages.select("first_day").distinct().orderBy("first_day").collect()
    if days:
        done = len(committed_segments(spark, target))
        steps = spark.createDataFrame([(r["first_day"], done + k) for k, r in enumerate(days)],
                                      "first_day date, step long")
        stepped = new_pages.join(F.broadcast(steps), "first_day")
        ledger = stepped.groupBy("step").agg(F.min("first_day").alias("first_day"),
                                             F.count(F.lit(1)).alias("pages"))
        commit_per_key(stepped.select("step", *_BY_DAY.names), ledger, target, key="step")
    return read_parquet(spark, target, _BY_DAY)


INCREMENTAL_PAGE_DIM_BY_DAY_SQL = f"""
WITH r AS (SELECT url, CAST({text_time('created_at')} AS DATE) AS d FROM raw_pageview
           WHERE {_USABLE}),
f AS (SELECT url, min(d) AS first_day FROM r WHERE d IS NOT NULL GROUP BY url),
n AS (SELECT * FROM f WHERE url NOT IN (SELECT url_text FROM page_dim))
SELECT id, url_text, url_hash, CAST(NULL AS DATE) AS first_day FROM page_dim
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM page_dim) + row_number() OVER (ORDER BY first_day, url),
       url, md5(url), first_day FROM n
"""


_RAW_ID = T.StructType([T.StructField("id", T.LongType())])


def normalize_pageviews(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                        warehouse: str | None = None) -> DataFrame:
    """Flat log to star schema: new pages are appended to the page table,
    accepted rows written as fact rows and rejected rows, with their reasons,
    to a rejects table. Returns every distinct raw id with its outcome.

    Several loads may go into one ``warehouse``: raw ids that it already holds are
    skipped, so replaying a load adds only what is missing. A load changes all three
    tables or none. The result covers all loads."""
    wh = warehouse_for(spark, "normalize-pageviews", warehouse)
    pages_path = working_table(spark, root, "page_dim", wh)
    fact_path, rejects_path = table_path(wh, "pageview_fact"), table_path(wh, "pageview_rejects")
    raw = read_table(spark, root, "raw_pageview")
    for path in (fact_path, rejects_path):
        if files.exists(spark, path):
            raw = raw.join(read_parquet(spark, path, _RAW_ID), "id", "left_anti")
    rows, new_pages = normalize.normalize_pageviews(
        raw, read_parquet(spark, pages_path, PAGE_DIM), read_table(spark, root, "device_lookup"),
        as_of)
    load = f"load-{uuid.uuid4().hex}"
    commit_together(wh, load, {
        pages_path: new_pages, fact_path: rows.where(F.size("reasons") == 0).select(*FACT_COLUMNS),
        rejects_path: rows.where(F.size("reasons") > 0)})
    accepted = read_parquet(spark, fact_path, PAGEVIEW_FACT).withColumn(
        "reasons", F.array().cast("array<string>"))
    return accepted.unionByName(read_parquet(spark, rejects_path, rows.schema))


NORMALIZE_PAGEVIEWS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM raw_pageview),
c AS (SELECT r.id, r.user_id, r.url, upper(trim(r.country)) AS country,
             {text_time('r.created_at')} AS created_at, r.duration_ms,
             {_CLEAN_DEVICE.replace('device', 'r.device')} AS dev FROM r),
e AS (SELECT c.*, list_filter([
        CASE WHEN NOT regexp_full_match(coalesce(country, ''), '[A-Z]{{2}}') THEN 'country' END,
        CASE WHEN created_at IS NULL THEN 'created_at' END,
        CASE WHEN duration_ms < 0 OR duration_ms > 4294967295 THEN 'duration_ms' END,
        CASE WHEN NOT ({_USABLE}) OR url IS NULL THEN 'url' END,
        CASE WHEN user_id < 0 OR user_id > 4294967295 THEN 'user_id' END], lambda x: x IS NOT NULL)
        AS reasons FROM c),
n AS (SELECT url, (SELECT coalesce(max(id), 0) FROM page_dim) + row_number() OVER (ORDER BY url) AS id
      FROM (SELECT DISTINCT url FROM e WHERE len(reasons) = 0
            AND url NOT IN (SELECT url_text FROM page_dim)))
SELECT e.id, e.user_id, CASE WHEN len(e.reasons) = 0 THEN coalesce(p.id, n.id) END AS page_id,
       e.country, CAST(CASE WHEN e.dev IS NULL THEN NULL ELSE coalesce(d.id, 4) END AS SMALLINT)
       AS device_id, e.created_at, e.duration_ms, e.reasons
FROM e LEFT JOIN page_dim p ON p.url_text = e.url LEFT JOIN n ON n.url = e.url
LEFT JOIN device_lookup d ON d.name = e.dev
"""


def export_flat_pageviews(spark: SparkSession, root: str,
                          warehouse: str | None = None) -> DataFrame:
    """Write the star schema back as a table in the flat log's format."""
    wh = warehouse_for(spark, "export-flat-pageviews", warehouse)
    flat = pageviews.export_flat_pageviews(read_table(spark, root, "pageview_fact"),
                                           read_table(spark, root, "page_dim"),
                                           read_table(spark, root, "device_lookup"))
    path = replace_table(flat.select("id", "user_id", "url", "country", "device", "created_at",
                                     "duration_ms"), table_path(wh, "raw_pageview"))
    return read_parquet(spark, path, RAW_PAGEVIEW)


EXPORT_FLAT_PAGEVIEWS_SQL = """
SELECT f.id, f.user_id, p.url_text AS url, f.country, d.name AS device,
       strftime(f.created_at, '%Y-%m-%d %H:%M:%S') AS created_at, f.duration_ms
FROM (SELECT DISTINCT * FROM pageview_fact) f JOIN page_dim p ON p.id = f.page_id
LEFT JOIN device_lookup d ON d.id = f.device_id
"""

# Outcome per raw id as the streaming conversion records it (one micro-batch).
STREAM_NORMALIZE_OUTCOME_SQL = f"""
SELECT id, page_id, country, device_id, created_at, len(reasons) = 0 AS accepted
FROM ({NORMALIZE_PAGEVIEWS_SQL})
"""


def rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Number of flat-log rows failing each rule of the star schema."""
    return normalize.rejects_by_reason(read_table(spark, root, "raw_pageview"),
                                       read_table(spark, root, "device_lookup"))


REJECTS_BY_REASON_SQL = f"""
SELECT reason, count(*) AS rows
FROM (SELECT unnest(reasons) AS reason FROM ({NORMALIZE_PAGEVIEWS_SQL}))
GROUP BY reason
"""
