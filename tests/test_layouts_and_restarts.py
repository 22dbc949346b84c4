"""Layout pruning, transactional JDBC appends and jobs re-run on the same
warehouse (as after a restart)."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from pageflow.jobs import loads, normalize
from pageflow.plans.pageviews import filter_country_time_range
from pageflow.schemas import FACT_COLUMNS, PAGEVIEW_FACT
from pageflow.sinks.layout import clustered_write
from pageflow.sources.tables import read_table
from pageflow.streaming import jobs as streaming
from tests.conftest import data_dir, rows_of


def test_clustered_layout_prunes_country_and_orders_time(spark, warehouse):
    fact = read_table(spark, data_dir("sf0.01"), "pageview_fact")
    target = clustered_write(fact, f"{warehouse}/clustered", partitions=4)
    countries = sorted(n for n in os.listdir(target) if n.startswith("country="))
    assert "country=UA" in countries and len(countries) > 3
    ua = f"{target}/country=UA"
    for name in os.listdir(ua):
        if name.endswith(".parquet"):
            times = [r[0] for r in spark.read.parquet(f"{ua}/{name}").select("created_at").collect()]
            assert times == sorted(times)
    table = spark.read.schema(PAGEVIEW_FACT).parquet(target)
    kept = filter_country_time_range(table.where(F.col("country") == "UA"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan
    assert rows_of(kept) == rows_of(filter_country_time_range(fact.where(F.col("country") == "UA")))


def test_day_by_day_dimension_resumes_without_repeats(spark, warehouse):
    root = data_dir("sf0.001")
    first = rows_of(normalize.incremental_page_dim_by_day(spark, root, warehouse=warehouse))
    again = rows_of(normalize.incremental_page_dim_by_day(spark, root, warehouse=warehouse))
    assert first == again
    assert len({r[0] for r in again}) == len(again)


def test_replay_in_order_is_idempotent(spark, warehouse):
    root = data_dir("sf0.001")
    first = rows_of(loads.replay_batches_in_order(spark, root, warehouse=warehouse))
    again = rows_of(loads.replay_batches_in_order(spark, root, warehouse=warehouse))
    assert first == again


def test_stream_ingest_ignores_replayed_input(spark, warehouse):
    root = data_dir("sf0.001")
    first = rows_of(streaming.stream_ingest_pageview_batches(spark, root, warehouse=warehouse))
    again = rows_of(streaming.stream_ingest_pageview_batches(spark, root, warehouse=warehouse))
    assert first == again
    fact = spark.read.schema(PAGEVIEW_FACT).option("recursiveFileLookup", "true") \
        .parquet(f"{warehouse}/pageview_fact.parquet")
    ids = [r.id for r in fact.select("id").collect()]
    assert len(ids) == len(set(ids)) == sum(r[1] for r in first if r[2])


def test_country_time_query_reads_a_clustered_table(spark, warehouse):
    from pageflow.jobs import pageviews as view_jobs
    from pageflow.sources.tables import table_path
    from tests.conftest import assert_same_as_sql, duck
    root = data_dir("sf0.01")
    clustered_write(read_table(spark, root, "pageview_fact"),
                    table_path(warehouse, "pageview_fact"), partitions=4)
    got = view_jobs.filter_country_time_range(spark, warehouse)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country" in plan
    assert_same_as_sql(got, duck(root), view_jobs.FILTER_COUNTRY_TIME_RANGE_SQL)


def test_bucketed_tables_join_without_a_shuffle(spark):
    from pageflow.sinks.layout import bucketed_write
    root = data_dir("sf0.001")
    suffix = uuid.uuid4().hex[:8]
    fact = read_table(spark, root, "pageview_fact")
    pages = read_table(spark, root, "page_dim").withColumnRenamed("id", "page_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bucketed_write(fact, f"fact_{suffix}", "page_id", 8)
        bucketed_write(pages, f"pages_{suffix}", "page_id", 8)
        joined = spark.table(f"fact_{suffix}").join(spark.table(f"pages_{suffix}"), "page_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == fact.join(pages, "page_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_empty_country_survives_the_clustered_layout(spark, warehouse):
    from pageflow.sources.tables import scan_table, table_path
    fact = read_table(spark, data_dir("sf0.001"), "pageview_fact")
    some = fact.withColumn("country", F.when(F.col("id") % 3 == 0, "").otherwise(F.col("country")))
    clustered_write(some, table_path(warehouse, "pageview_fact"), partitions=4)
    assert rows_of(scan_table(spark, warehouse, "pageview_fact")) == rows_of(some.select(*FACT_COLUMNS))


def test_pages_below_a_prefix_lie_in_few_files(spark, warehouse):
    import pyarrow.parquet as pq
    pages = spark.range(5000).select(
        "id", F.md5(F.col("id").cast("string")).alias("url_hash"),
        F.format_string("/%s/%d", F.substring(F.md5(F.col("id").cast("string")), 1, 1), "id").alias("url_text"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"))
    target = clustered_write(pages, f"{warehouse}/pages", layout="url", partitions=16)
    files = [os.path.join(d, f) for d, _, names in os.walk(target) for f in names if f.endswith(".parquet")]
    held = [pq.ParquetFile(f).metadata.row_group(0).column(2).statistics for f in files]
    hit = [s for s in held if s.min < "/b0" and s.max >= "/b/"]
    assert len(files) >= 12 and len(hit) <= 3
