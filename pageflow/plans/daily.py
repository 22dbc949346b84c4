"""Daily figures of pages, brought up to date for the days that got new views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dated_views(views: DataFrame, *key: str) -> DataFrame:
    """Distinct views by ``key`` that have a page and a time, with their calendar day."""
    rows = views.where("page_id is not null and created_at is not null")
    return rows.select(*key, F.to_date("created_at").alias("day"), "page_id", "user_id").distinct()


def daily_page_stats(views: DataFrame) -> DataFrame:
    """Per day and page: views and distinct known visitors of :func:`dated_views`.

    Views are counted per visitor first, so a busy page is spread over many tasks."""
    each = views.groupBy("day", "page_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy("day", "page_id").agg(F.sum("n").alias("views"), F.count("user_id").alias("known_users"))
