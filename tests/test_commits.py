"""All-or-nothing writes: failures leave tables and reports as they were, and
replays change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pageflow.jobs import integrity, loads
from pageflow.schemas import PAGEVIEW_BATCH, PAGEVIEW_FACT
from pageflow.sinks.commit import commit_segment, replace_table
from pageflow.sinks.report import publish_lines
from pageflow.sources.tables import read_parquet, table_path
from tests.conftest import data_dir, rows_of


def failing(df):
    # A value that cannot be cast makes the job fail while it writes.
    return df.withColumn("id", F.when(F.col("id") >= 0, F.lit("boom").cast("bigint")))


def test_replace_table_keeps_old_version_on_failure(spark, warehouse):
    target = f"{warehouse}/t"
    replace_table(spark.range(5), target)
    with pytest.raises(Exception):
        replace_table(failing(spark.range(3)), target)
    assert sorted(r.id for r in read_parquet(spark, target, spark.range(1).schema).collect()) == [
        0, 1, 2, 3, 4]


def test_commit_segment_replay_is_a_no_op(spark, warehouse):
    target = f"{warehouse}/t"
    assert commit_segment(spark.range(3), target, "a")
    assert not commit_segment(spark.range(10), target, "a")
    with pytest.raises(Exception):
        commit_segment(failing(spark.range(3)), target, "b")
    assert read_parquet(spark, target, spark.range(1).schema).count() == 3


def test_publish_replaces_whole_report_and_keeps_it_on_failure(spark, warehouse):
    target = f"{warehouse}/new/folder/report.txt"
    lines = spark.createDataFrame([(2, "b"), (1, "a")], "line_no int, line string")
    publish_lines(lines, target)
    assert open(target).read() == "a\nb\n"
    bad = lines.withColumn("line", F.when(F.col("line_no") > 0, F.lit("x").cast("int")).cast("string"))
    with pytest.raises(Exception):
        publish_lines(bad, target)
    assert open(target).read() == "a\nb\n"
    assert [n for n in os.listdir(os.path.dirname(target)) if not n.startswith(".")] == ["report.txt"]


def _tiny_tables(spark, root, batch_rows):
    fact = spark.createDataFrame(
        [(5, 1, 1, "UA", 1, __import__("datetime").datetime(2025, 9, 1), 10)], PAGEVIEW_FACT)
    fact.write.parquet(table_path(root, "pageview_fact"))
    spark.createDataFrame([(1, "h", "/", None), (2, "h2", "/a", None)],
                          "id bigint, url_hash string, url_text string, created_at timestamp_ntz") \
        .write.parquet(table_path(root, "page_dim"))
    spark.createDataFrame(batch_rows, PAGEVIEW_BATCH).write.parquet(table_path(root, "pageview_batch"))


def test_atomic_append_rejects_bad_batch_and_ignores_replays(spark, warehouse):
    import datetime as dt
    t = dt.datetime(2025, 9, 2)
    # Batch 1 is clean; batch 2's last row points to a page that does not exist.
    rows = [(1, 1, 7, 1, "UA", 1, t, 5), (1, 2, None, 2, "PL", None, t, None),
            (2, 1, 8, 1, "DE", 2, t, 9), (2, 2, 9, 42, "DE", 2, t, 9),
            (1, 1, 7, 1, "UA", 1, t, 5), (1, 2, None, 2, "PL", None, t, None)]
    root = f"{warehouse}/in"
    _tiny_tables(spark, root, rows)
    wh = f"{warehouse}/wh"
    first = rows_of(loads.atomic_append(spark, root, warehouse=wh))
    assert first == [(1, 2, True, 6, 7), (2, 2, False, None, None)]
    second = rows_of(loads.atomic_append(spark, root, warehouse=wh))
    assert second == first
    fact = read_parquet(spark, table_path(wh, "pageview_fact"), PAGEVIEW_FACT)
    assert sorted(r.id for r in fact.collect()) == [5, 6, 7]


def test_dedupe_twice_changes_nothing(spark, warehouse):
    root = data_dir("sf0.001")
    once = rows_of(integrity.dedupe_pageview_fact(spark, root, warehouse=warehouse))
    twice = rows_of(integrity.dedupe_pageview_fact(spark, root, warehouse=warehouse))
    assert once == twice and len(once) == len({r[0] for r in once})


def test_load_generators_are_reproducible_and_in_range(spark, warehouse):
    root = data_dir("sf0.001")
    a = loads.load_fact_pageviews(spark, root, n=300, seed=9, warehouse=f"{warehouse}/a")
    b = loads.load_fact_pageviews(spark, root, n=300, seed=9, warehouse=f"{warehouse}/b")
    assert rows_of(a) == rows_of(b)
    r = a.agg(F.min("user_id"), F.max("user_id"), F.min("page_id"), F.max("page_id"),
              F.min("duration_ms"), F.max("duration_ms"), F.count("*"),
              F.countDistinct("id")).first()
    assert 1 <= r[0] <= r[1] <= 20 and 1 <= r[2] <= r[3] <= 10 and 100 <= r[4] <= r[5] <= 1000
    assert r[6] == r[7] == 300
    files = os.listdir(f"{warehouse}/a/pageview_fact.parquet")
    segment = [f for f in files if f.startswith("seg-load")][0]
    parts = [p for p in os.listdir(f"{warehouse}/a/pageview_fact.parquet/{segment}")
             if p.endswith(".parquet")]
    for p in parts:
        n = spark.read.parquet(f"{warehouse}/a/pageview_fact.parquet/{segment}/{p}").count()
        assert n <= 200
    raw = loads.load_raw_pageviews(spark, root, n=250, seed=1, warehouse=f"{warehouse}/c")
    assert raw.count() == 250
    assert raw.where(~F.col("url").rlike("^/product/([1-9][0-9]?|100)$")).count() == 0
