"""Replacing, folding and loading stored tables, with failures at every step."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pageflow.jobs import loads, maintenance
from pageflow.schemas import (PAGE_DIM, PAGE_STATS_SEGMENT, PAGEVIEW_FACT, PAGEVIEW_LINE, RAW_PAGEVIEW, SCHEMAS)
from pageflow.sinks import commit, files
from pageflow.sources.tables import read_parquet, table_path
from tests.conftest import data_dir, rows_of


class Crash(BaseException):
    """Ends a job at once: nothing in the library handles it, as if the process had died."""


def stop_at(monkeypatch, step, error):
    """Let the job fail at its rename number ``step``."""
    rename, done = files.rename, []

    def counted(*args):
        if len(done) == step:
            done.append(None)
            raise error
        done.append(None)
        rename(*args)
    monkeypatch.setattr(files, "rename", counted)


def fail(*args):
    raise OSError


def made_up_pages(spark, root):
    pages = [(1, "a", "/Home", None), (2, "b", "/home", None), (3, "c", "/HOME", None), (4, "d", "/x", None)]
    spark.createDataFrame(pages, PAGE_DIM).write.parquet(table_path(root, "page_dim"))
    views = spark.range(12).select(
        "id", (F.col("id") % 3).alias("user_id"), (F.col("id") % 5 + 1).alias("page_id"), F.lit("UA").alias("country"),
        F.lit(1).cast("smallint").alias("device_id"), F.lit("2025-09-01").cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("long").alias("duration_ms"))
    views.union(views.limit(3)).write.parquet(table_path(root, "pageview_fact"))


def content(spark, wh):
    return {t: rows_of(read_parquet(spark, table_path(wh, t), SCHEMAS[t])) for t in ("page_dim", "pageview_fact")}


@pytest.mark.parametrize("error", [OSError, Crash])
def test_merging_pages_changes_both_tables_or_none(spark, warehouse, monkeypatch, error):
    root, wh = f"{warehouse}/in", f"{warehouse}/wh"
    made_up_pages(spark, root)
    before = content(spark, root)
    maintenance.working_table(spark, root, "page_dim", wh), maintenance.working_table(spark, root, "pageview_fact", wh)
    for step in range(4):
        with monkeypatch.context() as patch:
            stop_at(patch, step, error)
            with pytest.raises(error):
                maintenance.merge_duplicate_pages(spark, root, warehouse=wh)
        commit.recover(spark, wh)
        assert content(spark, wh) == before
    merged = rows_of(maintenance.merge_duplicate_pages(spark, root, warehouse=wh))
    assert merged == [(2, "/home", 1, 3), (3, "/HOME", 1, 2)]
    after = content(spark, wh)
    assert [r[0] for r in after["page_dim"]] == [1, 4]
    assert [r[2] for r in after["pageview_fact"]] == [{2: 1, 3: 1}.get(r[2], r[2]) for r in before["pageview_fact"]]
    assert rows_of(maintenance.merge_duplicate_pages(spark, root, warehouse=wh)) == []
    assert content(spark, wh) == after


def test_an_interrupted_replacement_leaves_the_old_table(spark, warehouse, monkeypatch):
    target = commit.replace_table(spark.range(5), f"{warehouse}/page_dim.parquet")
    with monkeypatch.context() as patch:
        stop_at(patch, 1, Crash)
        with pytest.raises(Crash):
            commit.replace_table(spark.range(9), target)
    assert not os.path.exists(target)
    assert commit.recover(spark, warehouse) == ["page_dim.parquet"]
    assert read_parquet(spark, target, spark.range(1).schema).count() == 5
    assert commit.recover(spark, warehouse) == []


def test_star_tables_are_reset_together(spark, warehouse, monkeypatch):
    root = data_dir("sf0.001")
    first = rows_of(loads.reset_star_tables(spark, root, warehouse=warehouse))
    names = ["page.parquet", "device.parquet", "fact.parquet"]
    inside = {n: sorted(os.listdir(f"{warehouse}/star/{n}")) for n in names}
    with monkeypatch.context() as patch:
        stop_at(patch, 5, OSError)
        with pytest.raises(OSError):
            loads.reset_star_tables(spark, root, warehouse=warehouse)
    assert {n: sorted(os.listdir(f"{warehouse}/star/{n}")) for n in names} == inside
    assert rows_of(loads.reset_star_tables(spark, root, warehouse=warehouse)) == first


def test_compacting_shows_old_segments_or_the_new_one(spark, warehouse, monkeypatch):
    root, path = f"{warehouse}/in", table_path(f"{warehouse}/wh", "page_stats_segment")
    rows = [(1, 1, 5, 3, 100), (1, 2, 1, 1, 7), (2, 1, 9, 4, None), (3, 1, 8, 4, 90), (2, 1, 9, 4, None)]
    spark.createDataFrame(rows, PAGE_STATS_SEGMENT).write.parquet(table_path(root, "page_stats_segment"))
    fold = lambda: rows_of(maintenance.compact_result_segments(spark, root, warehouse=f"{warehouse}/wh"))
    assert fold() == fold() == [(1, 3, 8, 4, 90), (2, 1, 1, 1, 7)]
    late = spark.createDataFrame([(4, 2, 2, 2, None)], PAGE_STATS_SEGMENT)
    assert commit.commit_segment(late, path, "4")
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_text", fail)
        with pytest.raises(OSError):
            fold()
    assert read_parquet(spark, path, PAGE_STATS_SEGMENT).count() == 3
    assert fold() == [(1, 3, 8, 4, 90), (2, 4, 2, 2, None)]
    assert not commit.commit_segment(late, path, "4")
    assert read_parquet(spark, path, PAGE_STATS_SEGMENT).count() == 2


def test_files_load_once_and_whole(spark, warehouse, monkeypatch):
    """The lines are made up, some of them broken on purpose."""
    good = "5\t/a\tUA\tmobile\t2025-09-01\t\\N"
    given = [(1, 1, "user_id\turl\tcountry\tdevice\tcreated_at\tduration_ms"), (1, 2, good), (1, 3, "5;/a"), (1, 4, ""),
             (2, 1, "\\N\t\\N\t\\N\t\\N\t\\N\t-3"), (2, 2, "1\t/a\tUKRA\tmobile\tx\t1.5"), (2, 3, "9" * 20 + "\t\t\t\t\t"),
             (2, 4, "1\t" + "é" * 1024 + "\t\t\t\t1\n"), (2, 5, "1\t" + "é" * 1024 + "\t\t\t\t1")]
    one, two, wh = f"{warehouse}/one", f"{warehouse}/two", f"{warehouse}/wh"
    for root, rows in ((one, given[:4] * 2), (two, given)):
        spark.createDataFrame(rows, PAGEVIEW_LINE).write.parquet(table_path(root, "pageview_line"))
        spark.createDataFrame([(7, 1, "/", "UA", None, None, 1)], RAW_PAGEVIEW).write.parquet(table_path(root, "raw_pageview"))
    load = lambda root: {r[:2]: r[2:] for r in map(tuple, loads.load_pageview_files(spark, root, warehouse=wh).collect())}
    with monkeypatch.context() as patch:
        stop_at(patch, 2, Crash)
        with pytest.raises(Crash):
            load(one)
    first = load(one)
    assert first == load(one)
    assert {k: v[0] for k, v in first.items()} == {(1, 1): "user_id", (1, 2): None, (1, 3): "fields", (1, 4): "fields"}
    assert first[1, 2] == (None, 8, 5, "/a", "UA", "mobile", "2025-09-01", None)
    second = load(two)
    assert second == load(two) and {k: second[k] for k in first} == first
    assert {k[1]: v[:2] for k, v in second.items() if k[0] == 2} == {
        1: (None, 9), 2: ("country", None), 3: ("user_id", None), 4: ("duration_ms", None), 5: (None, 10)}
    assert sorted(r[0] for r in rows_of(read_parquet(spark, table_path(wh, "raw_pageview"), RAW_PAGEVIEW))) == [7, 8, 9, 10]


def test_an_append_writes_only_the_new_rows(spark, warehouse):
    root = data_dir("sf0.001")
    new = loads.load_fact_pageviews(spark, root, n=20, warehouse=warehouse).count()
    path = table_path(warehouse, "pageview_fact")
    stored = spark.read.option("recursiveFileLookup", "true").parquet(path).count()
    assert stored == new == 20
    whole = read_parquet(spark, path, PAGEVIEW_FACT).count()
    assert whole == new + read_parquet(spark, table_path(root, "pageview_fact"), PAGEVIEW_FACT).count()


def test_forgotten_visitors_stay_forgotten(spark, warehouse):
    """The lines name made-up visitors 1 and 12."""
    root = data_dir("odd")
    first = maintenance.forget_visitors(spark, root, [1, 12], warehouse=warehouse).collect()
    again = maintenance.forget_visitors(spark, root, [1, 12], warehouse=warehouse).collect()
    assert sum(r.rows_changed for r in first) > 0 and sum(r.rows_changed for r in again) == 0
    for name in maintenance.VISITOR_TABLES:
        before, after = (read_parquet(spark, table_path(r, name), SCHEMAS[name]) for r in (root, warehouse))
        assert before.count() == after.count()
        changed = sum(r.rows_changed for r in first if r.table_name == name)
        assert before.exceptAll(after).count() == changed


def test_daily_figures_equal_those_computed_afresh(spark, warehouse, monkeypatch):
    root, late = data_dir("sf0.001"), f"{warehouse}/late"
    stats = lambda: {r[:2]: r[2:] for r in map(tuple, read_parquet(
        spark, f"{warehouse}/wh/daily_page_stats.parquet", maintenance._DAILY).collect())}
    with monkeypatch.context() as patch:
        stop_at(patch, 9, OSError)
        with pytest.raises(OSError):
            maintenance.refresh_daily_page_stats(spark, root, warehouse=f"{warehouse}/wh")
    old = stats()
    assert maintenance.refresh_daily_page_stats(spark, root, warehouse=f"{warehouse}/wh").count() > 0
    after = stats()
    assert maintenance.refresh_daily_page_stats(spark, root, warehouse=f"{warehouse}/wh").count() == 0
    assert stats() == after != old
    # A later batch with one made-up view by a new visitor on a day of its own.
    day = __import__("datetime").datetime(2025, 11, 2, 5)
    spark.createDataFrame([(10**9, 1, 10**8, 1, "UA", 1, day, 5)], SCHEMAS["pageview_batch"]).write.parquet(
        table_path(late, "pageview_batch"))
    read_parquet(spark, table_path(root, "pageview_fact"), PAGEVIEW_FACT).write.parquet(table_path(late, "pageview_fact"))
    assert rows_of(maintenance.refresh_daily_page_stats(spark, late, warehouse=f"{warehouse}/wh")) == [(day.date(), 1, 1, 1, 1)]
    assert stats() == after | {(day.date(), 1): (1, 1)}
