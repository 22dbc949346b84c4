"""Texts with a trailing newline, blocked deletes and failed table swaps; all rows are made up."""

from __future__ import annotations

import pytest

from pageflow.functions.amounts import is_numeric
from pageflow.functions.datetime import parse_datetime
from pageflow.plans.integrity import delete_restrict_plan
from pageflow.sinks import commit, files


def test_trailing_newline_is_not_part_of_a_value(spark):
    row = spark.createDataFrame([("2025-09-15\n", "12\n", "12 ")], "t string, a string, b string").select(
        parse_datetime("t"), is_numeric("a"), is_numeric("b")).first()
    assert tuple(row) == (None, False, True)


def test_views_of_a_missing_page_block_the_delete(spark):
    pages = spark.createDataFrame([(2,)], "id bigint")
    fact = spark.createDataFrame([(1, 99)], "id bigint, page_id bigint")
    assert not any(r.deleted for r in delete_restrict_plan(spark, pages, fact, [2, 99]).collect())


def test_failed_swap_keeps_the_old_table(spark, warehouse, monkeypatch):
    target = commit.replace_table(spark.range(3).toDF("id"), f"{warehouse}/t.parquet")
    rename = files.rename

    def failing(session, source, to):
        if ".staging-" in source:
            raise OSError("no rename")
        rename(session, source, to)

    monkeypatch.setattr(files, "rename", failing)
    with pytest.raises(OSError):
        commit.replace_table(spark.range(5).toDF("id"), target)
    assert spark.read.option("recursiveFileLookup", "true").parquet(target).count() == 3
