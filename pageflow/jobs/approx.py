"""Approximate jobs: ``(spark, tables_dir) -> DataFrame``. Their estimates are
checked against exact counts within the stated error by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageflow.plans import approx
from pageflow.sources.tables import read_table


def approx_unique_users_by_page(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per page, anonymous views as one."""
    return approx.approx_unique_users_by_page(read_table(spark, root, "pageview_fact"))


def approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 pages by estimated visitors for UA, 15-18 Sep 2025."""
    return approx.approx_top_pages(read_table(spark, root, "pageview_fact"),
                                   read_table(spark, root, "page_dim"))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile view duration per page."""
    return approx.approx_duration_quantiles(read_table(spark, root, "pageview_fact"))


def approx_daily_unique_users_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct known visitors per day and country."""
    return approx.approx_daily_unique_users_by_country(read_table(spark, root, "pageview_fact"))
