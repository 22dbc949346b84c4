"""Integrity checks of the star schema, restricted deletes and insert-if-absent."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageflow.functions import url_hash
from pageflow.operators import integrity as ops
from pageflow.operators.dedupe import distinct_by
from pageflow.schemas import FACT_COLUMNS


def check_unique(fact: DataFrame) -> DataFrame:
    """Fact ids carried by more than one row, with the number of rows."""
    return ops.duplicate_keys(fact.select("id"), "id")


def check_foreign_key(fact: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct fact views whose non-NULL page id is not in the page table."""
    orphans = ops.missing_references(fact.select("id", "page_id"), "page_id", pages, "id")
    return orphans.select("id", "page_id").distinct()


def check_domains(fact: DataFrame) -> DataFrame:
    """(id, rule) for every declared column rule a fact view breaks."""
    return ops.domain_violations(fact, "id", ops.fact_rules())


def check_page_hashes(pages: DataFrame) -> DataFrame:
    """Pages whose stored hash is not the MD5 of their URL text."""
    expected = url_hash("url_text")
    return (pages.where(~F.col("url_hash").eqNullSafe(expected))
            .select("id", "url_text", "url_hash", expected.alias("expected_hash")))


def check_unique_url_hash(pages: DataFrame) -> DataFrame:
    """URL hashes carried by two or more pages."""
    return ops.duplicate_keys(pages.select("url_hash"), "url_hash", name="pages")


def unused_pages(pages: DataFrame, fact: DataFrame) -> DataFrame:
    """Pages that no view refers to: the ones a restricted delete may remove."""
    return ops.unreferenced(pages, "id", fact, "page_id").select("id", "url_text")


def delete_restrict_plan(spark: SparkSession, pages: DataFrame, fact: DataFrame,
                         page_ids: Iterable[int]) -> DataFrame:
    """Per requested page: found, views referring to it, and whether it is deleted.

    The delete happens only when none of the requested pages has views, pages
    missing from the dimension included; otherwise nothing is deleted. The requested ids are a caller-supplied list.
    """
    requested = spark.createDataFrame([(int(i),) for i in sorted(set(page_ids))], "page_id bigint")
    found = requested.join(pages.select(F.col("id").alias("page_id")).distinct(), "page_id",
                           "left_semi").withColumn("found", F.lit(True))
    views = ops.reference_counts(requested, fact, "page_id", "id", "views")
    status = (views.join(found, "page_id", "left")
              .withColumn("found", F.coalesce("found", F.lit(False))))
    status = status.checkpoint(eager=True)
    # One scalar decides for the whole request: are there views on any requested page?
    blocking = status.agg(F.sum("views")).first()[0]
    return (status.withColumn("deleted", F.col("found") & F.lit(not blocking))
            .select("page_id", "found", "views", "deleted"))


def pages_after_delete(pages: DataFrame, decision: DataFrame) -> DataFrame:
    """The page table without the pages the decision deletes."""
    gone = decision.where("deleted").select(F.col("page_id").alias("id"))
    return pages.join(gone, "id", "left_anti")


def insert_ignore_rows(devices: DataFrame, candidates: DataFrame) -> DataFrame:
    """The device table after inserting the candidates whose id and name are both
    new; candidates carry a ``seq`` column giving their order."""
    inserted = ops.insert_ignore(devices, candidates, ["id", "name"], "seq")
    return devices.select("id", "name").unionByName(inserted.select("id", "name"))


def dedupe_fact(fact: DataFrame) -> DataFrame:
    """One row per view id, values unchanged."""
    return distinct_by(fact.select(*FACT_COLUMNS), ["id"])
