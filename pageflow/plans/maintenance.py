"""Merging duplicate pages, folding result segments and erasing visitors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.operators.lookups import bounded_broadcast

# A (page, page kept) pair takes 16 bytes, so this many stay far below the broadcast limit.
MERGED_BROADCAST_LIMIT = 1_000_000


def duplicate_pages(pages: DataFrame) -> DataFrame:
    """Pages whose URL equals that of a page with a smaller id apart from case, with the
    smallest such id as ``kept_page_id``."""
    groups = (pages.groupBy(F.lower("url_text").alias("same"))
              .agg(F.min("id").alias("kept_page_id"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    return (pages.join(groups, F.lower(pages["url_text"]) == groups["same"]).where("id <> kept_page_id")
            .select(F.col("id").alias("page_id"), "url_text", "kept_page_id"))


def moved_views(fact: DataFrame, merged: DataFrame) -> DataFrame:
    """``merged`` pages with the number of distinct views that refer to them."""
    ids = bounded_broadcast(merged.select("page_id"), MERGED_BROADCAST_LIMIT)
    counts = (fact.select("id", "page_id").join(ids, "page_id").groupBy("page_id")
              .agg(F.count_distinct("id").alias("views_moved")))
    return merged.join(counts, "page_id", "left").fillna(0, ["views_moved"])


def move_views(fact: DataFrame, merged: DataFrame) -> DataFrame:
    """The fact table with the views of ``merged`` pages referring to the pages kept."""
    kept = bounded_broadcast(merged.select("page_id", "kept_page_id"), MERGED_BROADCAST_LIMIT)
    return (fact.join(kept, "page_id", "left")
            .withColumn("page_id", F.coalesce("kept_page_id", "page_id")).select(*fact.columns))


def latest_page_stats(segments: DataFrame) -> DataFrame:
    """Per page its row of the latest segment, as it stands there. Compacting the result
    again, alone or with later segments, gives the same."""
    values = [c for c in segments.columns if c not in ("page_id", "segment_no")]
    latest = segments.groupBy("page_id").agg(
        F.max("segment_no").alias("segment_no"), F.max_by(F.struct(*values), "segment_no").alias("latest"))
    return latest.select("page_id", "segment_no", *(F.col("latest")[v].alias(v) for v in values))


def visitor_of_line(line: str = "line") -> Column:
    """The visitor id, without leading zeros, that begins a delivered line; NULL if the
    text before the first tab or semicolon is anything else."""
    digits = F.regexp_extract(line, r"^([0-9]+)[\t;]", 1)
    return F.when(digits != "", F.regexp_replace(digits, "^0+(?=[0-9])", ""))


def named_visitor(table: DataFrame, visitors: Iterable[int]) -> Column:
    """The chosen visitor that a stored row names, else NULL."""
    named = F.col("user_id").cast("string") if "user_id" in table.columns else visitor_of_line()
    return F.when(named.isin([str(v) for v in visitors]), named.cast("bigint"))


def without_visitors(table: DataFrame, visitors: Iterable[int]) -> DataFrame:
    """The same rows, those that name a chosen visitor made anonymous."""
    found = named_visitor(table, visitors).isNotNull()
    if "user_id" in table.columns:
        return table.withColumn("user_id", F.when(~found, F.col("user_id")))
    return table.withColumn("line", F.when(found, F.regexp_replace("line", "^[0-9]+", r"\\N")).otherwise(F.col("line")))
