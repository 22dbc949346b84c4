"""Traffic of the site's sections, the levels of its URL paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.plans.visitors import page_path


def page_sections(pages: DataFrame) -> DataFrame:
    """Each page's sections from the root down: ``page_id``, ``section``, ``depth``."""
    parts = F.filter(F.split(page_path(), "/"), lambda part: part != "")
    depth = F.explode(F.sequence(F.lit(0), F.size("parts")))
    levels = pages.select(F.col("id").alias("page_id"), parts.alias("parts")).select("page_id", "parts", depth.alias("depth"))
    return levels.select("page_id", "depth", F.concat(
        F.lit("/"), F.array_join(F.slice("parts", F.lit(1), F.col("depth")), "/")).alias("section"))


def site_section_traffic(pages: DataFrame, fact: DataFrame) -> DataFrame:
    """Per section: its pages, their distinct views, and the distinct known visitors.

    Views are counted per page before they are joined to the sections, and visitors
    reduced to distinct (page, visitor) pairs, so only small rows are repeated for the
    levels of a path."""
    sections = page_sections(pages)
    views = fact.groupBy("page_id").agg(F.count_distinct("id").alias("views"))
    counts = (sections.join(views, "page_id", "left").groupBy("section", "depth")
              .agg(F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum("views"), F.lit(0)).alias("views")))
    visitors = (fact.where("user_id is not null").select("page_id", "user_id").distinct()
                .join(sections, "page_id").select("section", "user_id").distinct()
                .groupBy("section").agg(F.count(F.lit(1)).alias("known_users")))
    return counts.join(visitors, "section", "left").fillna(0, ["known_users"]).select(
        "section", F.col("depth").cast("int").alias("depth"), "pages", "views", "known_users")
