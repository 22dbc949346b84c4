"""Approximate queries against exact answers, within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from pageflow.jobs import approx
from pageflow.sources.tables import read_table
from tests.conftest import data_dir


def test_unique_users_estimates_within_five_percent(spark):
    root = data_dir("sf0.01")
    fact = read_table(spark, root, "pageview_fact")
    exact = fact.groupBy("page_id").agg(
        (F.count_distinct("user_id") + F.max(F.col("user_id").isNull().cast("int"))).alias("e"))
    est = approx.approx_unique_users_by_page(spark, root)
    joined = exact.join(est, "page_id", "full")
    assert joined.where(F.col("e").isNull() | F.col("unique_users_est").isNull()).count() == 0
    assert joined.where(F.abs(F.col("unique_users_est") - F.col("e")) > 0.05 * F.col("e")).count() == 0


def test_daily_country_estimates_within_five_percent(spark):
    root = data_dir("odd")
    fact = read_table(spark, root, "pageview_fact")
    keys = [F.to_date("created_at").alias("day"), F.upper("country").alias("country")]
    exact = fact.groupBy(*keys).agg(F.count_distinct("user_id").alias("e"))
    est = approx.approx_daily_unique_users_by_country(spark, root)
    joined = exact.join(est, ["day", "country"], "full")
    assert joined.count() == exact.count()
    assert joined.where(F.abs(F.col("unique_users_est") - F.col("e")) > 0.05 * F.col("e")).count() == 0


def test_approx_top_pages_are_near_the_top(spark):
    root = data_dir("sf0.01")
    fact = read_table(spark, root, "pageview_fact").where(
        (F.lower("country") == "ua") & F.col("created_at").between(
            F.lit("2025-09-15 00:00:00").cast("timestamp_ntz"),
            F.lit("2025-09-18 23:59:59").cast("timestamp_ntz")))
    exact = {r[0]: r[1] for r in fact.select("page_id", "user_id").distinct()
             .groupBy("page_id").count().collect()}
    kth = sorted(exact.values(), reverse=True)[4]
    got = approx.approx_top_pages(spark, root).orderBy("rank").collect()
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
    for r in got:
        e = exact[r["page_id"]]
        assert abs(r["unique_users_est"] - e) <= 0.05 * e
        assert e >= 0.9 * kth


def test_duration_quantiles_hold_a_near_rank(spark):
    root = data_dir("odd")
    fact = read_table(spark, root, "pageview_fact").dropDuplicates(["id"]).where(
        F.col("duration_ms").between(0, 4294967295))
    values: dict[int, list[int]] = {}
    for r in fact.select("page_id", "duration_ms").collect():
        values.setdefault(r[0], []).append(r[1])
    got = approx.approx_duration_quantiles(spark, root).collect()
    assert len(got) == len(values)
    for r in got:
        v = sorted(values[r["page_id"]])
        n = len(v)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[name]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
