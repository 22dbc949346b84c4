"""Queries over the flat page-view log, whose times are text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.functions import equals_ignore_case, parse_datetime, timestamp_literal, url_hash
from pageflow.operators.counting import count_distinct_values
from pageflow.operators.dedupe import distinct_by
from pageflow.operators.ranking import top_k
from pageflow.plans.pageviews import DEFAULT_COUNTRY, TimeBound

RAW_RANGE = ("2025-09-14 00:00:00", "2025-09-16 23:59:59")
COMPARE_RANGE = ("2025-09-14 00:00:00", "2025-09-18 23:59:59")


def with_event_time(raw: DataFrame) -> DataFrame:
    return raw.withColumn("event_time", parse_datetime("created_at"))


def parsed_times(raw: DataFrame) -> DataFrame:
    """One row per raw id: the stored time text and its parsed time (or NULL)."""
    rows = distinct_by(raw.select("id", "created_at"), ["id"])
    return rows.select("id", "created_at", parse_datetime("created_at").alias("event_time"))


def _in_range(col: str, lo: TimeBound, hi: TimeBound):
    return (F.col(col) >= timestamp_literal(lo)) & (F.col(col) <= timestamp_literal(hi))


def filter_time_range_text(raw: DataFrame, lo: TimeBound = RAW_RANGE[0],
                           hi: TimeBound = RAW_RANGE[1]) -> DataFrame:
    """Views whose text time parses into [lo, hi]; unparseable times drop out."""
    rows = with_event_time(raw).where(_in_range("event_time", lo, hi))
    return distinct_by(rows, ["id"]).select(
        "id", "user_id", "url", "country", "device", "duration_ms", "event_time")


def url_hashes(raw: DataFrame) -> DataFrame:
    """Every distinct non-NULL URL with its MD5 hash key."""
    urls = raw.select("url").where(F.col("url").isNotNull()).distinct()
    return urls.select("url", url_hash("url").alias("url_hash"))


def unique_users_by_url(raw: DataFrame) -> DataFrame:
    """Distinct known visitors per URL as stored (NULL URL is one group)."""
    return count_distinct_values(raw, ["url"], "user_id", "unique_users", nulls_as_one=False)


def _country_time_views(raw: DataFrame, country: str, lo: TimeBound, hi: TimeBound) -> DataFrame:
    return (with_event_time(raw.where(equals_ignore_case("country", country)))
            .where(_in_range("event_time", lo, hi)))


def top_pages_raw(raw: DataFrame, country: str = DEFAULT_COUNTRY, lo: TimeBound = RAW_RANGE[0],
                  hi: TimeBound = RAW_RANGE[1], k: int = 5, count_anonymous: bool = False,
                  case_insensitive: bool = False) -> DataFrame:
    """Top ``k`` URLs by distinct known visitors for one country (ignoring case)
    and time range, from the flat log. Times are parsed per row, so unlike the
    star schema no filter reaches the scan except on the country column.

    ``count_anonymous`` counts all anonymous views of a URL as one more visitor;
    ``case_insensitive`` groups URLs that differ only by letter case."""
    if case_insensitive:
        if count_anonymous:
            raise ValueError("case_insensitive grouping counts known visitors only")
        return top_pages_raw_case_insensitive(raw, country, lo, hi, k)
    views = _country_time_views(raw, country, lo, hi)
    counts = count_distinct_values(views, ["url"], "user_id", "unique_users",
                                   nulls_as_one=count_anonymous)
    return (top_k(counts, k, [F.desc("unique_users"), F.asc_nulls_last("url")])
            .select("url", "unique_users", "rank").orderBy("rank"))


def top_pages_raw_case_insensitive(raw: DataFrame, country: str = DEFAULT_COUNTRY,
                                   lo: TimeBound = RAW_RANGE[0], hi: TimeBound = RAW_RANGE[1],
                                   k: int = 5) -> DataFrame:
    """Like :func:`top_pages_raw`, but URLs that differ only by letter case form
    one group, the way a case-insensitive database collation groups text.
    ``url`` shows the group's first spelling in binary order."""
    views = _country_time_views(raw, country, lo, hi).withColumn("url_key", F.lower("url"))
    counts = (views.groupBy("url_key")
              .agg(F.min("url").alias("url"),
                   F.count_distinct("user_id").alias("unique_users")))
    return (top_k(counts, k, [F.desc("unique_users"), F.asc_nulls_last("url_key")])
            .select("url", "unique_users", "rank").orderBy("rank"))


def compare_top_pages_models(raw: DataFrame, country: str = DEFAULT_COUNTRY,
                             lo: TimeBound = COMPARE_RANGE[0],
                             hi: TimeBound = COMPARE_RANGE[1]) -> DataFrame:
    """Per URL, the flat model's count (anonymous views ignored) next to the star
    model's count (all anonymous views as one visitor)."""
    views = _country_time_views(raw, country, lo, hi).where(
        F.col("url").isNotNull() & (F.col("url") != ""))
    anonymous = F.max(F.col("user_id").isNull().cast("int")) == 1
    return (views.groupBy("url")
            .agg(F.count_distinct("user_id").alias("legacy_users"), anonymous.alias("has_anonymous"))
            .select("url", "legacy_users",
                    (F.col("legacy_users") + F.col("has_anonymous").cast("bigint")).alias("star_users"),
                    "has_anonymous"))


def page_first_seen(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Per page the log row and time at which its exact URL was first seen, NULL if never.

    Rows whose time text is no time are ignored; of equally early rows the smallest id
    counts. The earliest row of each URL is a minimum, combined before the shuffle, so a
    URL with a tenth of all rows costs one row per task."""
    seen = raw.select("url", F.struct(parse_datetime("created_at").alias("time"), "id").alias("at"))
    first = (seen.where("url is not null and at.time is not null").groupBy(F.col("url").alias("url_text"))
             .agg(F.min("at").alias("at")))
    return pages.join(first, "url_text", "left").select(
        F.col("id").alias("page_id"), "url_text", F.col("at.id").alias("first_raw_id"),
        F.col("at.time").alias("first_seen"))
