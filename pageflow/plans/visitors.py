"""What known visitors do over time: visits, funnels, returns and activity.

Anonymous views (NULL ``user_id``) take no part. A visitor may hold a large share of all
views, so nothing here gathers one visitor's views in a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.operators.lookups import bounded_broadcast
from pageflow.operators.numbering import PARTITION, SEQUENCE, carry_forward, range_tagged

DEFAULT_GAP_SECONDS = 1800
STEP_PAGES_BROADCAST_LIMIT = 1_000_000


def known_views(fact: DataFrame, *columns: str) -> DataFrame:
    """Distinct views with a visitor: copies of a view count once."""
    return fact.where("user_id is not null").select("id", "user_id", *columns).distinct()


def visitor_sessions(fact: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Visits of each known visitor: views at most ``gap_seconds`` apart.

    Views are sorted by visitor and time over all tasks. Each task finds the visits that
    begin in its range, given only the last view before it, and the numbers of visits in
    earlier ranges make the count run through.
    """
    order = ["user_id", "created_at", "id"]
    views = range_tagged(known_views(fact, "created_at", "page_id"), order)
    here = Window.partitionBy(PARTITION).orderBy(SEQUENCE)
    before = carry_forward(views, F.max_by(F.struct("user_id", "created_at"), SEQUENCE))
    last = F.coalesce(F.lag(F.struct("user_id", "created_at")).over(here), F.col("carried"))
    same = ((last["user_id"] == F.col("user_id"))
            & (F.col("created_at") <= F.timestamp_add("SECOND", F.lit(gap_seconds), last["created_at"])))
    marked = (views.join(F.broadcast(before), PARTITION)
              .withColumn("starts", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1)).drop("carried"))
    marked = marked.checkpoint(eager=True)
    earlier = carry_forward(marked, F.sum("starts"), lambda total, n: (total or 0) + n)
    visit = F.coalesce(F.col("carried"), F.lit(0)) + F.sum("starts").over(here)
    at = F.struct("created_at", "id")
    visits = (marked.join(F.broadcast(earlier), PARTITION).withColumn("visit", visit)
              .groupBy("user_id", "visit").agg(
                  F.min("created_at").alias("started_at"), F.max("created_at").alias("ended_at"),
                  F.count(F.lit(1)).alias("views"), F.min_by("page_id", at).alias("entry_page_id"),
                  F.max_by("page_id", at).alias("exit_page_id")).checkpoint(eager=True))
    firsts = visits.groupBy("user_id").agg(F.min("visit").alias("first"))
    return visits.join(firsts, "user_id").select(
        "user_id", (F.col("visit") - F.col("first") + 1).alias("session_no"), "started_at", "ended_at", "views",
        "entry_page_id", "exit_page_id")


def page_path(url: str = "url_text") -> Column:
    """A URL before its first question mark."""
    return F.substring_index(url, "?", 1)


# Steps in order, each with the condition that a page's path meets.
FUNNEL = {"product": "startswith(path, '/product/')", "cart": "path = '/cart'", "checkout": "path = '/checkout'"}


def checkout_funnel(fact: DataFrame, pages: DataFrame, steps: dict[str, str] = FUNNEL) -> DataFrame:
    """How many known visitors reach each step after all the steps before it.

    A visitor reaches a step at their earliest view of its pages after they reached the
    step before. Earliest views are minima, combined before any shuffle.
    """
    number = F.coalesce(*(F.when(F.expr(condition), i) for i, condition in enumerate(steps.values(), 1)))
    step_pages = (pages.select(F.col("id").alias("page_id"), page_path().alias("path"))
                  .select("page_id", number.alias("step_no")).where("step_no is not null"))
    views = (fact.where("user_id is not null").select("user_id", "page_id", F.struct("created_at", "id").alias("at"))
             .join(bounded_broadcast(step_pages, STEP_PAGES_BROADCAST_LIMIT), "page_id")
             .select("user_id", "step_no", "at").checkpoint(eager=True))
    reached, counts = None, []
    for i, name in enumerate(steps, 1):
        seen = views.where(F.col("step_no") == i)
        if reached is not None:
            seen = seen.join(reached, "user_id").where(F.col("at") > F.col("since"))
        reached = seen.groupBy("user_id").agg(F.min("at").alias("since"))
        counts.append(reached.agg(F.count(F.lit(1)).alias("visitors")).select(
            F.lit(i).alias("step_no"), F.lit(name).alias("step"), "visitors"))
    return reduce(DataFrame.unionByName, counts)


def active_days(fact: DataFrame) -> DataFrame:
    """Distinct (visitor, day) pairs."""
    return fact.where("user_id is not null").select("user_id", F.to_date("created_at").alias("day")).distinct()


def visitor_retention(fact: DataFrame) -> DataFrame:
    """Per day of first visit and number of days since: visitors seen then, and all who
    first came on that day. A visitor has at most one row for each day of the calendar."""
    first = F.min("day").over(Window.partitionBy("user_id"))
    seen = active_days(fact).withColumn("first_day", first)
    counts = (seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("visitors")))
    everyone = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.withColumn("cohort_size", everyone)


def active_visitors(fact: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per day: known visitors active within the last 1, 7 and 30 days.

    A day of activity makes its visitor count for the next ``span`` days, or until their
    next active day. Only the days on which visitors begin and cease to count are summed,
    so no visitor is repeated for each day."""
    days = active_days(fact).withColumn("next", F.lead("day").over(Window.partitionBy("user_id").orderBy("day")))
    changes = None
    for span in spans:
        ends = F.least(F.date_add("day", span), F.coalesce("next", F.date_add("day", span)))
        change = days.select(F.explode(F.array(F.struct(F.col("day"), F.lit(1).alias("n")),
                                               F.struct(ends.alias("day"), F.lit(-1).alias("n")))).alias("c"))
        change = change.groupBy("c.day").agg(F.sum("c.n").alias(f"active_{span}d"))
        changes = change if changes is None else changes.join(change, "day", "full")
    calendar = days.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    # From here on there is one row for each day of the calendar.
    so_far = Window.orderBy("day")
    running = calendar.join(changes, "day", "left").select(
        "day", *(F.coalesce(F.sum(f"active_{s}d").over(so_far), F.lit(0)).alias(f"active_{s}d") for s in spans))
    return running.where(F.col(f"active_{max(spans)}d") > 0)
