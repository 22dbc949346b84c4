"""Approximate distinct counts and quantiles.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, Apache
DataSketches): each task keeps one bounded sketch per group and only sketches
are shuffled, so a page with a third of all views costs the same as any
other. Small groups stay in the sketch's exact list and set modes. With
2^14 buckets the relative standard error is about 0.8%, so an error above 5%
is a six-sigma event. Sketches can also be stored and merged later with
``hll_union_agg``. Quantiles use ``percentile_approx``, whose rank error is at
most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.functions import equals_ignore_case
from pageflow.operators.dedupe import distinct_by
from pageflow.operators.lookups import page_urls
from pageflow.operators.ranking import top_k
from pageflow.plans.pageviews import DEFAULT_COUNTRY, DEFAULT_RANGE, TimeBound, in_time_range
from pageflow.schemas import UINT32_MAX

SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct(col: str, nulls_as_one: bool, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct non-NULL values (plus one when ``nulls_as_one`` and the
    group has a NULL); 0 for a group of NULLs only."""
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("double")
    if nulls_as_one:
        estimate = estimate + F.max(F.col(col).isNull().cast("double"))
    return estimate


def approx_unique_users_by_page(fact: DataFrame) -> DataFrame:
    """Estimated distinct visitors per page, all anonymous views as one."""
    return fact.groupBy("page_id").agg(approx_distinct("user_id", True).alias("unique_users_est"))


def approx_top_pages(fact: DataFrame, pages: DataFrame, country: str = DEFAULT_COUNTRY,
                     lo: TimeBound = DEFAULT_RANGE[0], hi: TimeBound = DEFAULT_RANGE[1],
                     k: int = 5) -> DataFrame:
    """Top ``k`` pages by estimated distinct visitors for one country and range."""
    views = fact.where(equals_ignore_case("country", country) & in_time_range("created_at", lo, hi))
    estimates = views.groupBy("page_id").agg(
        approx_distinct("user_id", True).alias("unique_users_est"))
    ranked = top_k(estimates, k, [F.desc("unique_users_est"), F.asc("page_id")])
    return (ranked.join(page_urls(pages), "page_id", "left")
            .select("page_id", "url", "unique_users_est", "rank").orderBy("rank"))


def approx_duration_quantiles(fact: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid durations per page,
    counting each view id once."""
    views = distinct_by(fact.select("id", "page_id", "duration_ms"), ["id"]).where(
        F.col("duration_ms").between(0, UINT32_MAX))
    q = F.percentile_approx("duration_ms", QUANTILES, QUANTILE_ACCURACY)
    return (views.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("page_id", "n", *[F.col("q")[i].cast("bigint").alias(name)
                                      for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_daily_unique_users_by_country(fact: DataFrame) -> DataFrame:
    """Estimated distinct known visitors per day and upper-cased country."""
    return (fact.groupBy(F.to_date("created_at").alias("day"), F.upper("country").alias("country"))
            .agg(approx_distinct("user_id", False).alias("unique_users_est")))
