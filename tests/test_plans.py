"""Physical plans: filters reach the scan, top-k avoids a full sort, no Python
runs per row."""

from __future__ import annotations

from pageflow.jobs import approx, integrity, normalize, orders, pageviews, rawlog
from tests.conftest import data_dir


def plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_top_pages_pushes_filters_and_takes_top_k(spark):
    text = plan(pageviews.top_pages(spark, data_dir("sf0.001")))
    assert "PushedFilters" in text and "In(country" in text
    assert "GreaterThanOrEqual(created_at" in text and "LessThanOrEqual(created_at" in text
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<user_id:bigint,page_id:bigint,country:string,created_at" in text


def test_per_group_top_k_limits_before_the_shuffle(spark):
    text = plan(pageviews.top_pages_per_country(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_no_python_in_query_plans(spark):
    root = data_dir("sf0.001")
    for df in (pageviews.top_pages(spark, root), rawlog.top_pages_raw(spark, root),
               orders.order_summary(spark, root), integrity.check_domains(spark, root),
               normalize.encode_devices(spark, root), approx.approx_top_pages(spark, root),
               pageviews.page_traffic_summary(spark, root)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
