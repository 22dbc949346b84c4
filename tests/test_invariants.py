"""Laws that tie the queries together."""

from __future__ import annotations

from pyspark.sql import functions as F

from pageflow.jobs import orders as order_jobs
from pageflow.jobs import pageviews as view_jobs
from pageflow.plans import normalize, pageviews, rawlog
from pageflow.sources.tables import read_table
from tests.conftest import data_dir, rows_of


def test_star_and_flat_top_pages_agree_after_normalisation(spark):
    root = data_dir("odd")
    raw = read_table(spark, root, "raw_pageview")
    pages = read_table(spark, root, "page_dim")
    rows, new_pages = normalize.normalize_pageviews(raw, pages, read_table(spark, root, "device_lookup"),
                                                    "2025-10-01 00:00:00")
    accepted = rows.where(F.size("reasons") == 0)
    all_pages = pages.unionByName(new_pages)
    lo, hi, k = "2025-09-14 00:00:00", "2025-09-18 23:59:59", 100000
    star = pageviews.top_pages(accepted, all_pages, "UA", lo, hi, k, count_anonymous=True)
    # The same accepted rows in the flat layout, with their cleaned country.
    flat = (raw.distinct().join(accepted.select("id", F.col("country").alias("clean")), "id")
            .withColumn("country", F.col("clean")).drop("clean"))
    flat_top = rawlog.top_pages_raw(flat, "UA", lo, hi, k, count_anonymous=True)
    assert rows_of(star.select("url", "unique_users")) == rows_of(flat_top.select("url", "unique_users"))
    assert star.count() > 0


def test_results_do_not_depend_on_partition_count(spark):
    root = data_dir("sf0.001")
    jobs = [view_jobs.top_pages_per_country, view_jobs.sort_recent_first,
            view_jobs.page_traffic_summary, order_jobs.order_summary]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([rows_of(job(spark, root)) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_hot_keys_give_exact_results(spark):
    # Made-up views: page 1 holds a third of all rows, id 7 arrives 500 times,
    # and a tenth of the visitors are anonymous.
    import datetime as dt
    import random
    from pageflow.operators.numbering import number_rows
    from pageflow.schemas import PAGEVIEW_FACT
    rng = random.Random(11)
    base = dt.datetime(2025, 9, 15)
    rows = []
    for i in range(3000):
        page = 1 if i % 3 == 0 else rng.randint(2, 60)
        user = None if i % 10 == 0 else rng.randint(1, 400)
        rows.append((i, user, page, rng.choice(["UA", "ua", "PL"]), 1,
                     base + dt.timedelta(seconds=rng.randint(0, 3 * 86400)), 10))
    rows += [rows[7]] * 500
    fact = spark.createDataFrame(rows, PAGEVIEW_FACT).repartition(6)
    distinct = {r[0]: r for r in rows}
    want = {}
    for r in distinct.values():
        want.setdefault(r[2], set()).add(r[1])
    got = {r[0]: r[1] for r in pageviews.unique_users_by_page(fact).collect()}
    assert got == {p: len(u) for p, u in want.items()}
    order = sorted(distinct.values(), key=lambda r: (-r[5].timestamp(), r[0]))
    positions = {r["id"]: r["position"] for r in pageviews.sort_recent_first(fact).collect()}
    assert positions == {r[0]: n + 1 for n, r in enumerate(order)}
    numbered = number_rows(fact.select("page_id"), ["page_id"], name="n", partitions=5)
    assert sorted(r["n"] for r in numbered.collect()) == list(range(1, len(rows) + 1))


def test_numbering_splits_a_hot_tied_value(spark):
    from pageflow.operators.numbering import number_rows
    # Two thirds of the rows share k = 0; they must not all land in one partition.
    df = spark.range(0, 4000).select((F.col("id") % 3 == 0).cast("int").alias("k"))
    numbered = number_rows(df, ["k"], name="n", partitions=6)
    assert sorted(r["n"] for r in numbered.collect()) == list(range(1, 4001))
    counts = [r[1] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert max(counts) < 4000 * 2 / 3
