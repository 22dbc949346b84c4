"""Small worked examples: a handful of rows for each table and the results they must give."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pageflow.plans import integrity, normalize, orders, pageviews, rawlog
from pageflow.schemas import DEVICE_LOOKUP, DEVICE_NAMES, PAGE_DIM, PAGEVIEW_FACT, PAYMENT, RAW_PAGEVIEW

# Rows made up for these tests; their answers were worked out by hand.
# Orders: (id, amount, status).
ORDERS = [(1, "75", "paid"), (2, "12.5", "paid"), (3, "-8", "paid"), (4, "60", "refunded"), (5, "0", "paid"),
          (6, "31.25", "paid"), (7, "500", "pending"), (8, "-2", "paid"), (9, "44", "paid")]

PAGES = ["/", "/tea", "/coffee", "/cups/3", "/faq"]

# Views of the star schema: (id, user, page, country, device, time, duration).
FACT = [(21, 3, 2, "UA", 1, "2025-09-15 08:00:00", 40), (22, 4, 2, "UA", 2, "2025-09-15 08:00:00", 41),
        (23, 3, 4, "UA", 1, "2025-09-16 23:10:00", 42), (24, 5, 4, "UA", 3, "2025-09-17 07:00:00", 43),
        (25, 6, 4, "ua", 2, "2025-09-18 07:30:00", 44), (26, 6, 1, "UA", 2, "2025-09-18 09:00:00", 45),
        (27, 7, 1, "PL", 2, "2025-09-16 09:00:00", 46), (28, 8, 3, "UA", 1, "2025-09-21 09:00:00", 47)]

# Rows of the flat log: (id, user, url, country, device, time, duration).
RAW = [(1, 3, "/tea", "UA", "desktop", "2025-09-14 10:00:00", 10), (2, 4, "/tea", "UA", "mobile", "2025-09-16 11:00:00", 20),
       (3, 3, "/", "PL", "mobile", "2025-09-15 08:00:00", 30), (4, 5, "/faq", "UA", "desktop", "2025-09-15 09:00:00", 40)]


def payments(spark, ids):
    return spark.createDataFrame([(i, f"user{i}", a, s) for i, a, s in ORDERS if i in ids], PAYMENT)


def star(spark):
    pages = spark.createDataFrame(
        [(i + 1, "", u, dt.datetime(2025, 9, 1)) for i, u in enumerate(PAGES)], PAGE_DIM
    ).withColumn("url_hash", F.md5("url_text"))
    fact = spark.createDataFrame(
        [(i, u, p, c, d, dt.datetime.fromisoformat(t), ms) for i, u, p, c, d, t, ms in FACT],
        PAGEVIEW_FACT)
    devices = spark.createDataFrame(DEVICE_NAMES, DEVICE_LOOKUP)
    return fact, pages, devices


def test_reports(spark):
    full = orders.order_summary(payments(spark, range(1, 10))).first()
    assert tuple(full) == (9, 4, 162.75, 40.6875)
    lines = [r["line"] for r in orders.render_report(payments(spark, range(1, 10))).orderBy("line_no")
             .collect()]
    assert lines == ["Start report", "Valid orders: 4", "Total paid: 162.75", "Avg amount: 40.69"]
    first_three = orders.order_summary(payments(spark, range(1, 4))).first()
    assert tuple(first_three) == (3, 2, 87.5, 43.75)


def test_old_report_adds_negative_amounts(spark):
    assert orders.legacy_report(payments(spark, range(1, 4))).first()["line"] == "Total paid = 79.5"
    assert float(orders.total_paid_unvalidated(payments(spark, range(1, 10))).first()[0]) == 152.75


def test_report_without_valid_orders(spark):
    pending = payments(spark, [4, 7])
    lines = [r["line"] for r in orders.render_report(pending).orderBy("line_no").collect()]
    assert lines == ["Start report", "Valid orders: 0", "Total paid: 0", "Avg amount: N/A"]
    assert tuple(orders.order_summary(pending.limit(0)).first()) == (0, 0, 0.0, 0.0)


def test_flat_top_pages(spark):
    raw = spark.createDataFrame(RAW, RAW_PAGEVIEW)
    got = [(r["url"], r["unique_users"]) for r in rawlog.top_pages_raw(raw).orderBy("rank").collect()]
    assert got == [("/tea", 2), ("/faq", 1)]


def test_star_top_pages_event_order_and_restricted_delete(spark):
    fact, pages, devices = star(spark)
    got = [(r["url"], r["unique_users"]) for r in
           pageviews.top_pages(fact, pages).orderBy("rank").collect()]
    assert got == [("/cups/3", 3), ("/tea", 2), ("/", 1)]
    order = [r["event_id"] for r in
             pageviews.event_details(fact, pages, devices).orderBy("position").collect()]
    assert order == [28, 26, 25, 24, 23, 27, 21, 22]
    assert [r["id"] for r in integrity.unused_pages(pages, fact).collect()] == [5]
    blocked = integrity.delete_restrict_plan(spark, pages, fact, [2, 5]).collect()
    assert not any(r["deleted"] for r in blocked)
    allowed = integrity.delete_restrict_plan(spark, pages, fact, [5, 99]).orderBy("page_id").collect()
    assert [(r["page_id"], r["found"], r["views"], r["deleted"]) for r in allowed] == [
        (5, True, 0, True), (99, False, 0, False)]


def test_device_names_survive_unknown_ids(spark):
    fact, pages, devices = star(spark)
    odd = fact.limit(2).withColumn("device_id", F.when(F.col("id") == 21, None).otherwise(99)
                                   .cast("smallint"))
    got = pageviews.event_details(odd, pages, devices).collect()
    assert len(got) == 2 and all(r["device_name"] is None for r in got)


def test_flat_top_pages_options(spark):
    # Made-up flat rows: the same page in two spellings and an anonymous view.
    rows = RAW + [(5, None, "/tea", "UA", "mobile", "2025-09-15 12:00:00", 10),
                  (6, 6, "/Tea", "ua", "mobile", "2025-09-16 12:00:00", 10)]
    raw = spark.createDataFrame(rows, RAW_PAGEVIEW)
    plain = {r["url"]: r["unique_users"] for r in rawlog.top_pages_raw(raw).collect()}
    assert plain == {"/tea": 2, "/faq": 1, "/Tea": 1}
    anon = {r["url"]: r["unique_users"] for r in rawlog.top_pages_raw(raw, count_anonymous=True)
            .collect()}
    assert anon["/tea"] == 3
    folded = {r["url"]: r["unique_users"] for r in
              rawlog.top_pages_raw(raw, case_insensitive=True).collect()}
    assert folded == {"/Tea": 3, "/faq": 1}


def test_normalisation_rejects_rows_the_star_schema_forbids(spark):
    # Made-up flat rows: a NULL URL, a 3-letter country, a negative duration,
    # an unknown device name, and a clean row with odd spacing and case.
    rows = [(1, 5, None, "UA", "desktop", "2025-09-15 10:00:00", 100),
            (2, 5, "/a", "UKR", "mobile", "2025-09-15 10:00:00", 100),
            (3, 5, "/b", "PL", "tablet", "2025-09-15 10:00:00", -1),
            (4, 5, "/", " ua", "smart-tv", "2025-9-15 1:2:3", 100),
            (4, 5, "/", " ua", "smart-tv", "2025-9-15 1:2:3", 100)]
    raw = spark.createDataFrame(rows, RAW_PAGEVIEW)
    _, pages, devices = star(spark)
    out, new_pages = normalize.normalize_pageviews(raw, pages, devices, "2025-10-01 00:00:00")
    got = {r["id"]: r for r in out.collect()}
    assert len(got) == 4
    assert got[1]["reasons"] == ["url"] and got[1]["page_id"] is None
    assert got[2]["reasons"] == ["country"]
    assert got[3]["reasons"] == ["duration_ms"]
    assert got[4]["reasons"] == [] and got[4]["page_id"] == 1
    assert (got[4]["country"], got[4]["device_id"]) == ("UA", 4)
    assert got[4]["created_at"] == dt.datetime(2025, 9, 15, 1, 2, 3)
    assert new_pages.count() == 0


def test_generated_rows_do_not_depend_on_partitioning(spark):
    from pageflow.plans import generate
    a = generate.generate_pageview_events(spark, 500, 3, "2025-09-30 12:00:00", 10)
    b = a.repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    c = generate.generate_raw_pageviews(spark, 300, 3).coalesce(1)
    d = generate.generate_raw_pageviews(spark, 300, 3).repartition(5)
    assert sorted(c.collect()) == sorted(d.collect())
