"""Streaming jobs: results over several files and micro-batches, and restarts
that resume without losing or repeating input."""

from __future__ import annotations

from pyspark.sql import functions as F

from pageflow.schemas import PAGEVIEW_FACT
from pageflow.sources.tables import read_table, table_path
from pageflow.streaming import jobs
from tests.conftest import data_dir, rows_of


def _split_fact(spark, source_root, root, parts):
    """Copy the fact table into ``parts`` files, each id's copies spread apart."""
    fact = read_table(spark, source_root, "pageview_fact")
    chunks = fact.withColumn("_part", F.abs(F.hash(F.monotonically_increasing_id())) % parts)
    for p in range(parts):
        chunks.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append") \
            .parquet(table_path(root, "pageview_fact"))
    return fact


def test_dedupe_resumes_after_restart(spark, warehouse):
    src = data_dir("sf0.001")
    root = f"{warehouse}/in"
    fact = _split_fact(spark, src, root, 2)
    wh = f"{warehouse}/wh"
    jobs.stream_dedupe_pageviews(spark, root, warehouse=wh)
    # New files arrive: repeated copies of rows already seen, plus the rest.
    fact.limit(50).write.mode("append").parquet(table_path(root, "pageview_fact"))
    out = jobs.stream_dedupe_pageviews(spark, root, warehouse=wh)
    assert rows_of(out) == rows_of(fact.dropDuplicates(["id"]))


def test_unique_users_by_page_over_many_files(spark, warehouse):
    src = data_dir("odd")
    root = f"{warehouse}/in"
    fact = _split_fact(spark, src, root, 3)
    got = rows_of(jobs.stream_unique_users_by_page(spark, root, warehouse=f"{warehouse}/wh"))
    want = rows_of(fact.select("page_id", "user_id").distinct().groupBy("page_id").count())
    assert got == want


def test_hourly_counts_keep_late_rows(spark, warehouse):
    src = data_dir("sf0.001")
    root = f"{warehouse}/in"
    fact = _split_fact(spark, src, root, 2)
    got = rows_of(jobs.stream_hourly_page_views(spark, root, warehouse=f"{warehouse}/wh"))
    hour = F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour_start")
    want = rows_of(fact.groupBy(hour, "page_id").agg(
        F.count_distinct("id").alias("views"),
        (F.count_distinct("user_id") + F.max(F.col("user_id").isNull().cast("int")))
        .alias("unique_users")))
    assert got == want
    assert PAGEVIEW_FACT["created_at"].dataType.simpleString() == "timestamp_ntz"


def _split_table(spark, source_root, root, name, key, parts):
    """Copy table ``name`` into ``parts`` files split by ``key``; a last file
    repeats every row of the smallest key, as a late replay."""
    table = read_table(spark, source_root, name)
    for p in range(parts):
        table.where(F.abs(F.hash(key)) % parts == p).coalesce(1).write.mode("append") \
            .parquet(table_path(root, name))
    first = table.agg(F.min(key)).first()[0]
    table.where(F.col(key) == first).coalesce(1).write.mode("append") \
        .parquet(table_path(root, name))
    for other in ("page_dim", "device_lookup"):
        read_table(spark, source_root, other).write.parquet(table_path(root, other))
    return table


def test_normalize_stream_over_several_micro_batches(spark, warehouse):
    from pageflow.plans import normalize
    src = data_dir("odd")
    root = f"{warehouse}/in"
    raw = _split_table(spark, src, root, "raw_pageview", "id", 2)
    out = jobs.stream_normalize_raw_pageviews(spark, root, warehouse=f"{warehouse}/wh",
                                                   max_files_per_trigger=1)
    got = {r["id"]: r for r in out.collect()}
    assert len(got) == raw.select("id").distinct().count()
    pages = read_table(spark, src, "page_dim")
    batch, _ = normalize.normalize_pageviews(raw, pages, read_table(spark, src, "device_lookup"))
    largest = max(r["id"] for r in pages.select("id").collect())
    new_ids: dict[str, int] = {}
    for r in batch.collect():
        g = got[r["id"]]
        assert g["accepted"] == (len(r["reasons"]) == 0)
        assert (g["country"], g["device_id"], g["created_at"]) == (
            r["country"], r["device_id"], r["created_at"])
        if not g["accepted"]:
            assert g["page_id"] is None
            continue
        if r["page_id"] <= largest:
            assert g["page_id"] == r["page_id"]
        else:
            assert g["page_id"] > largest
            new_ids.setdefault(r["page_id"], g["page_id"])
            assert new_ids[r["page_id"]] == g["page_id"]
    assert len(set(new_ids.values())) == len(new_ids)


def test_ingest_stream_over_several_micro_batches(spark, warehouse):
    from pageflow.jobs import loads
    from tests.conftest import duck, sql_rows
    src = data_dir("sf0.01")
    root = f"{warehouse}/in"
    _split_table(spark, src, root, "pageview_batch", "batch_id", 3)
    got = rows_of(jobs.stream_ingest_pageview_batches(
        spark, root, warehouse=f"{warehouse}/wh", max_files_per_trigger=1))
    _, want = sql_rows(duck(src), loads.STREAM_INGEST_VERDICTS_SQL)
    assert got == want
    fact = spark.read.schema(PAGEVIEW_FACT).option("recursiveFileLookup", "true") \
        .parquet(f"{warehouse}/wh/pageview_fact.parquet")
    ids = [r.id for r in fact.select("id").collect()]
    assert len(ids) == len(set(ids)) == sum(r[1] for r in got if r[2])


def test_paid_orders_stream_publishes_the_report(spark, warehouse):
    from pageflow.plans import orders
    root = data_dir("odd")
    wh = f"{warehouse}/wh"
    summary = jobs.stream_paid_orders_summary(spark, root, warehouse=wh)
    payment = read_table(spark, root, "payment")
    assert rows_of(summary) == rows_of(orders.order_summary(payment))
    lines = [r["line"] for r in orders.render_report(payment).orderBy("line_no").collect()]
    with open(f"{wh}/report/report.txt") as report:
        assert report.read() == "".join(f"{line}\n" for line in lines)


def test_top_pages_stream_over_several_micro_batches(spark, warehouse):
    from pageflow.plans import pageviews
    src = data_dir("odd")
    root = f"{warehouse}/in"
    fact = _split_table(spark, src, root, "pageview_fact", "id", 3)
    got = jobs.stream_top_pages(spark, root, warehouse=f"{warehouse}/wh", max_files_per_trigger=1)
    want = pageviews.top_pages(fact, read_table(spark, src, "page_dim"))
    assert rows_of(got) == rows_of(want)


def _batch_rows(spark, rows):
    """Made-up batch rows (batch_id, row_no, page_id) with valid other values."""
    import datetime as dt
    from pageflow.schemas import PAGEVIEW_BATCH
    at = dt.datetime(2025, 9, 1, 12)
    return spark.createDataFrame(
        [{"batch_id": b, "row_no": n, "user_id": 7, "page_id": page, "country": "UA",
          "device_id": 1, "created_at": at, "duration_ms": 10} for b, n, page in rows],
        PAGEVIEW_BATCH).coalesce(1)


def test_ingest_judges_a_batch_on_all_its_files(spark, warehouse):
    from pageflow.schemas import PAGE_DIM
    root, wh = f"{warehouse}/in", f"{warehouse}/wh"
    spark.createDataFrame([(1, "h", "/", None)], PAGE_DIM).write.parquet(
        table_path(root, "page_dim"))
    arriving = table_path(root, "pageview_batch")

    def run():
        return rows_of(jobs.stream_ingest_pageview_batches(spark, root, warehouse=wh,
                                                           max_files_per_trigger=1))

    def stored(name):
        return spark.read.option("recursiveFileLookup", "true").parquet(table_path(wh, name))

    # Both batches are split over two files; batch 6 has its bad row in the second.
    _batch_rows(spark, [(5, 1, 1), (5, 2, 1), (6, 1, 1)]).write.mode("append").parquet(arriving)
    _batch_rows(spark, [(5, 3, 1), (5, 4, 1), (6, 2, 99)]).write.mode("append").parquet(arriving)
    assert run() == [(5, 4, True), (6, 2, False)]
    assert sorted(r.id for r in stored("pageview_fact").collect()) == [1, 2, 3, 4]
    # Later: a copy of a known row, a late row of each old batch, and a new batch.
    _batch_rows(spark, [(5, 1, 1), (5, 9, 1), (6, 9, 99), (7, 1, 1)]).write.mode(
        "append").parquet(arriving)
    assert run() == run() == [(5, 4, True), (6, 2, False), (7, 1, True)]
    assert sorted(r.id for r in stored("pageview_fact").collect()) == [1, 2, 3, 4, 5]
    set_aside = {(r.batch_id, r.row_no): r.reasons[-1] for r in
                 stored("pageview_batch_quarantine").collect()}
    assert set_aside == {(6, 2): "page_missing", (5, 9): "late", (6, 9): "late"}


def test_top_pages_stream_drops_an_unknown_leader(spark, warehouse):
    import datetime as dt
    from pageflow.schemas import PAGE_DIM
    root = f"{warehouse}/in"
    spark.createDataFrame([(1, "h", "/", None)], PAGE_DIM).write.parquet(
        table_path(root, "page_dim"))
    at = dt.datetime(2025, 9, 10)
    for views in ([(1, 1, 1)], [(2, 1, 99), (3, 2, 99)]):  # page 99 takes the lead
        spark.createDataFrame([(i, u, p, "UA", 1, at, 5) for i, u, p in views],
                              PAGEVIEW_FACT).coalesce(1).write.mode("append").parquet(
            table_path(root, "pageview_fact"))
    got = jobs.stream_top_pages(spark, root, lo="2025-09-01 00:00:00", hi="2025-09-30 00:00:00",
                                k=1, warehouse=f"{warehouse}/wh", max_files_per_trigger=1)
    assert got.collect() == []
