"""Visitor reports where one visitor holds a third of all views, and times in a zone that
skips an hour."""

from __future__ import annotations

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from pageflow.functions import format_datetime, start_of
from pageflow.plans import pageviews, visitors
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def views(spark):
    """Made-up views: visitor 0 has a third of them; many are exactly the longest gap apart."""
    rows = spark.range(6000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 41).alias("user_id"), (F.col("id") % 7).alias("page_id"),
        F.timestamp_add("SECOND", (F.xxhash64("id") % 400) * 900, F.lit("2025-09-10").cast("timestamp_ntz")).alias("created_at"))
    return rows.unionByName(rows.where("id % 10 = 0")).unionByName(rows.limit(5).withColumn("user_id", F.lit(None).cast("long")))


def test_sessions_of_a_busy_visitor_span_tasks(spark, views):
    found = rows_of(visitors.visitor_sessions(views.repartition(8)))
    want = []
    rows = sorted({(r.user_id, r.created_at, r.id, r.page_id) for r in views.where("user_id is not null").collect()})
    for user, mine in groupby(rows, key=lambda r: r[0]):
        visits = []
        for _, at, _, page in mine:
            if visits and (at - visits[-1][-1][0]).total_seconds() <= 1800:
                visits[-1].append((at, page))
            else:
                visits.append([(at, page)])
        want += [(user, n, v[0][0], v[-1][0], len(v), v[0][1], v[-1][1]) for n, v in enumerate(visits, 1)]
    assert sorted(found) == sorted(want)
    assert sum(r[4] for r in found) == len(rows)


def test_a_cart_before_the_first_product_does_not_count(spark):
    pages = spark.createDataFrame([(1, "/product/7?x"), (2, "/cart"), (3, "/checkout?y"), (4, "/cart/")], "id long, url_text string")
    seen = {1: [1, 4, 2, 3], 2: [2, 1, 3], 3: [1, 2, 2, 1], 4: [2, 3], None: [1, 2, 3], 5: [3, 2, 1, 2, 1, 3]}
    rows = [(10 * (u or 9) + i, u, p) for u, path in seen.items() for i, p in enumerate(path)]
    fact = (spark.createDataFrame(rows, "id long, user_id long, page_id long")
            .withColumn("created_at", F.lit("2025-09-10").cast("timestamp_ntz")))
    assert rows_of(visitors.checkout_funnel(fact.union(fact), pages)) == [(1, "product", 4), (2, "cart", 3), (3, "checkout", 2)]


def test_laws_of_retention_and_activity(spark, views):
    cohorts = visitors.visitor_retention(views).collect()
    assert all(r.days_later >= 0 for r in cohorts)
    first = [r for r in cohorts if r.days_later == 0]
    assert all(r.visitors == r.cohort_size for r in first) and sum(r.visitors for r in first) == 41
    days = sorted(visitors.active_visitors(views).collect())
    assert all(r.active_1d <= r.active_7d <= r.active_30d for r in days)
    assert len(set(days[0][1:])) == 1 and days[-1].active_30d == 41


@pytest.mark.parametrize("zone", ["UTC", "Europe/Kyiv"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # Clocks in Kyiv went from 3:00 to 4:00 on that morning.
        fact = spark.sql("select 1L id, timestamp_ntz'2025-03-30 03:30:00.75' created_at")
        assert fact.select(format_datetime("created_at"), start_of("hour", "created_at").cast("string"),
                           start_of("second", "created_at").cast("string")).first()[:] == (
            "2025-03-30 03:30:00", "2025-03-30 03:00:00", "2025-03-30 03:30:00")
        shifted = pageviews.shifted_times(fact, seconds=-3600, days=1).first()
        assert (shifted.seconds_text, shifted.days_text) == ("2025-03-30 02:30:00", "2025-03-31 03:30:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
