"""Jobs that rewrite stored tables: ``(spark, tables_dir) -> DataFrame``.

Where several tables change together, a failure leaves all of them as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageflow.jobs.workspace import warehouse_for, working_table
from pageflow.plans import daily, maintenance
from pageflow.schemas import PAGE_DIM, PAGE_STATS_SEGMENT, PAGEVIEW_FACT, SCHEMAS
from pageflow.sinks import files
from pageflow.sinks.commit import (
    commit_together,
    compact_table,
    recover,
    replace_table,
    replace_tables,
    stage_folders,
)
from pageflow.sources.tables import read_parquet, read_table, table_path


def merge_duplicate_pages(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Merge pages whose URLs differ only by case into the one with the smallest id and
    move their views there. Returns the pages merged away; a second run finds none."""
    wh = warehouse_for(spark, "merge-duplicate-pages", warehouse)
    pages_path, fact_path = (working_table(spark, root, t, wh) for t in ("page_dim", "pageview_fact"))
    pages, fact = read_parquet(spark, pages_path, PAGE_DIM), read_parquet(spark, fact_path, PAGEVIEW_FACT)
    merged = maintenance.moved_views(fact, maintenance.duplicate_pages(pages)).checkpoint()
    if not merged.isEmpty():
        kept = pages.join(merged.select(F.col("page_id").alias("id")), "id", "left_anti")
        replace_tables({fact_path: maintenance.move_views(fact, merged), pages_path: kept.select(*PAGE_DIM.names)})
    return merged.select("page_id", "url_text", "kept_page_id", "views_moved")


MERGE_DUPLICATE_PAGES_SQL = """
SELECT p.id AS page_id, p.url_text, k.id AS kept_page_id,
       (SELECT count(DISTINCT f.id) FROM pageview_fact f WHERE f.page_id = p.id) AS views_moved
FROM page_dim p JOIN (SELECT lower(url_text) AS same, min(id) AS id FROM page_dim GROUP BY 1) k
  ON k.same = lower(p.url_text) AND k.id <> p.id
"""


def compact_result_segments(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Fold the segments of the page statistics into one that holds each page's latest row."""
    wh = warehouse_for(spark, "compact-result-segments", warehouse)
    path = working_table(spark, root, "page_stats_segment", wh)
    compact_table(spark, path, PAGE_STATS_SEGMENT, maintenance.latest_page_stats)
    return read_parquet(spark, path, PAGE_STATS_SEGMENT).select(
        "page_id", "segment_no", "views", "unique_users", "mean_duration_ms")


COMPACT_RESULT_SEGMENTS_SQL = """
SELECT DISTINCT page_id, segment_no, views, unique_users, mean_duration_ms FROM page_stats_segment s
WHERE segment_no = (SELECT max(segment_no) FROM page_stats_segment t WHERE t.page_id = s.page_id)
"""

VISITOR_TABLES = ["raw_pageview", "pageview_fact", "pageview_batch", "pageview_line"]


def forget_visitors(spark: SparkSession, root: str, visitors: Iterable[int] = (1, 2, 3),
                    warehouse: str | None = None) -> DataFrame:
    """Make every stored row that names one of the chosen visitors anonymous, in all
    page-view tables and delivered lines; no row is lost. ``visitors`` is a request's
    list, small enough to be written into the queries."""
    wh = warehouse_for(spark, "forget-visitors", warehouse)
    visitors = sorted(set(visitors))
    paths = {name: working_table(spark, root, name, wh) for name in VISITOR_TABLES}
    tables = {name: read_parquet(spark, path, SCHEMAS[name]) for name, path in paths.items()}
    asked = spark.createDataFrame([(n, v) for n in VISITOR_TABLES for v in visitors], "table_name string, user_id bigint")
    found = None
    for name, table in tables.items():
        rows = table.select(F.lit(name).alias("table_name"), maintenance.named_visitor(table, visitors).alias("user_id"))
        found = rows if found is None else found.unionByName(rows)
    counts = found.where("user_id is not null").groupBy("table_name", "user_id").agg(F.count("*").alias("rows_changed"))
    report = asked.join(counts, ["table_name", "user_id"], "left").fillna(0, ["rows_changed"]).checkpoint()
    changed = {r.table_name for r in report.where("rows_changed > 0").select("table_name").distinct().collect()}
    if changed:
        replace_tables({paths[n]: maintenance.without_visitors(tables[n], visitors) for n in VISITOR_TABLES if n in changed})
    return report


FORGET_VISITORS_SQL = """
WITH named AS (
  SELECT 'raw_pageview' AS table_name, user_id FROM raw_pageview
  UNION ALL SELECT 'pageview_fact', user_id FROM pageview_fact
  UNION ALL SELECT 'pageview_batch', user_id FROM pageview_batch
  UNION ALL SELECT 'pageview_line', TRY_CAST(regexp_extract(line, '^([0-9]+)[\\t;]', 1) AS BIGINT) FROM pageview_line)
SELECT t.table_name, v.user_id,
       (SELECT count(*) FROM named n WHERE n.table_name = t.table_name AND n.user_id = v.user_id) AS rows_changed
FROM (SELECT DISTINCT table_name FROM named) t, (SELECT unnest([1, 2, 3])::BIGINT AS user_id) v
"""


def recover_tables(spark: SparkSession, warehouse: str, names: Iterable[str]) -> DataFrame:
    """Bring a warehouse back to its last complete state after a crash.

    Returns for each named table whether an interrupted replacement was taken back, and
    the rows it holds now."""
    restored = recover(spark, warehouse)
    rows = [(name, table_path("", name).lstrip("/") in restored,
             read_parquet(spark, table_path(warehouse, name), SCHEMAS[name]).count()) for name in names]
    return spark.createDataFrame(rows, "table_name string, restored boolean, row_count bigint")


_APPLIED = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("row_no", T.IntegerType()),
                         T.StructField("day", T.DateType()), T.StructField("page_id", T.LongType()),
                         T.StructField("user_id", T.LongType())])
_DAILY = T.StructType([T.StructField("day", T.DateType()), T.StructField("page_id", T.LongType()),
                       T.StructField("views", T.LongType()), T.StructField("known_users", T.LongType())])


def refresh_daily_page_stats(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Add incoming batches to the stored daily page figures, rewriting only their days.

    The figures begin as those of the fact table. The views of each run are kept, in the
    same commit as the figures, so that a replay adds nothing and visitors seen before
    count once. Returns the pages and days that got new views."""
    wh = warehouse_for(spark, "refresh-daily-page-stats", warehouse)
    stats, applied = table_path(wh, "daily_page_stats"), table_path(wh, "applied_views")
    fact = read_table(spark, root, "pageview_fact")
    if not files.exists(spark, stats):
        replace_table(daily.daily_page_stats(daily.dated_views(fact, "id")).repartition("day"), stats, partition_by=["day"])
    new = daily.dated_views(read_table(spark, root, "pageview_batch"), "batch_id", "row_no")
    seen = spark.createDataFrame([], _APPLIED)
    if files.exists(spark, applied):
        seen = read_parquet(spark, applied, _APPLIED)
        new = new.join(seen, ["batch_id", "row_no"], "left_anti")
    new = new.checkpoint()
    days = [r.day for r in new.select("day").distinct().collect()]
    if not days:
        return spark.createDataFrame([], "day date, page_id bigint, new_views bigint, views bigint, known_users bigint")
    # The range reaches the scan of the fact table, the list then picks the days.
    within = ((F.col("created_at") >= F.lit(min(days)).cast("timestamp_ntz"))
              & (F.col("created_at") < F.date_add(F.lit(max(days)), 1).cast("timestamp_ntz")))
    columns = ["day", "page_id", "user_id"]
    old = daily.dated_views(fact.where(within), "id").select(*columns).unionAll(seen.select(*columns))
    fresh = daily.daily_page_stats(old.where(F.col("day").isin(days)).unionAll(new.select(*columns))).checkpoint()
    moves = stage_folders(fresh.repartition("day"), stats, "day", wh)
    commit_together(wh, f"refresh-{uuid.uuid4().hex[:12]}", {applied: new.select(*_APPLIED.names)}, moves=moves)
    added = new.groupBy("day", "page_id").agg(F.count(F.lit(1)).alias("new_views"))
    return added.join(fresh, ["day", "page_id"]).select("day", "page_id", "new_views", "views", "known_users")


REFRESH_DAILY_PAGE_STATS_SQL = """
WITH b AS (SELECT DISTINCT batch_id, row_no, CAST(created_at AS DATE) AS day, page_id, user_id FROM pageview_batch
           WHERE page_id IS NOT NULL AND created_at IS NOT NULL),
n AS (SELECT day, page_id, count(*) AS new_views FROM b GROUP BY ALL),
u AS (SELECT day, page_id, user_id FROM b
      UNION ALL SELECT CAST(created_at AS DATE), page_id, user_id
                FROM (SELECT DISTINCT id, created_at, page_id, user_id FROM pageview_fact))
SELECT n.day, n.page_id, n.new_views, count(*) AS views, count(DISTINCT u.user_id) AS known_users
FROM n JOIN u USING (day, page_id) GROUP BY ALL
"""
