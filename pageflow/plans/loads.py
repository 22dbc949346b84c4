"""Incoming load batches: checks, ids and the rows to append to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.operators.dedupe import distinct_by
from pageflow.operators.integrity import broken_rules, fact_rules
from pageflow.operators.numbering import number_rows

BATCH_KEY = ["batch_id", "row_no"]
FACT_VALUES = ["user_id", "page_id", "country", "device_id", "created_at", "duration_ms"]


def flag_unknown_pages(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``page_missing``: the row's non-NULL page id is not in the page table.

    Only the distinct page ids of the rows are compared with the page table;
    the few unknown ids are then joined back (broadcast by adaptive execution
    when small), so the rows are never shuffled by their skewed page id.
    """
    keys = rows.select("page_id").where(F.col("page_id").isNotNull()).distinct()
    unknown = (keys.join(pages.select(F.col("id").alias("page_id")), "page_id", "left_anti")
               .withColumn("page_missing", F.lit(True)))
    return (rows.join(unknown, "page_id", "left")
            .withColumn("page_missing", F.coalesce("page_missing", F.lit(False))))


def batch_rules() -> list:
    """The fact table's column rules plus the page reference."""
    return fact_rules() + [("page_missing", F.col("page_missing"))]


def checked_rows(batch: DataFrame, pages: DataFrame) -> DataFrame:
    """Every batch row (copies included) with the list of rules it breaks and ``bad``."""
    flagged = flag_unknown_pages(batch, pages)
    return (flagged.withColumn("reasons", broken_rules(batch_rules()))
            .withColumn("bad", F.size("reasons") > 0))


def batch_verdicts(checked: DataFrame) -> DataFrame:
    """Per batch: distinct rows, how many times it arrived, bad rows, accepted.

    Copies are counted while they are collapsed (combined on the map side), so
    the per-batch figures need no distinct aggregates."""
    rows = checked.groupBy(*BATCH_KEY, "bad").agg(F.count(F.lit(1)).alias("arrivals"))
    per = rows.groupBy("batch_id").agg(
        F.sum("arrivals").alias("total_rows"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("bad")).alias("bad_rows"))
    return per.select(
        "batch_id", "row_count", (F.col("total_rows") / F.col("row_count")).cast("bigint")
        .alias("copies"), "bad_rows", (F.col("bad_rows") == 0).alias("accepted"))


def validate_batches(batch: DataFrame, pages: DataFrame) -> DataFrame:
    return batch_verdicts(checked_rows(batch, pages))


def quarantine_rows(checked: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The distinct bad rows of rejected batches, with their reasons."""
    rejected = verdicts.where(~F.col("accepted")).select("batch_id")
    return (distinct_by(checked.where("bad"), BATCH_KEY)
            .join(rejected, "batch_id", "left_semi")
            .select(*BATCH_KEY, *FACT_VALUES, "reasons"))


def late_rows(checked: DataFrame, judged: DataFrame, earlier: DataFrame) -> DataFrame:
    """Rows of already judged batches that are no copies of ``earlier`` arrivals, with
    the reason ``late`` after any rules they break."""
    rows = distinct_by(checked.join(judged, "batch_id", "left_semi"), BATCH_KEY)
    return (rows.join(earlier, BATCH_KEY, "left_anti")
            .select(*BATCH_KEY, *FACT_VALUES,
                    F.array_append("reasons", F.lit("late")).alias("reasons")))


def distinct_batch_rows(batch: DataFrame) -> DataFrame:
    """One row per (batch_id, row_no): replayed copies count once."""
    return distinct_by(batch, BATCH_KEY)


def assign_ids(batch: DataFrame, start: int) -> DataFrame:
    """Ids start+1, start+2, ... for the distinct batch rows in (batch_id, row_no)
    order; dense and independent of how the input is split."""
    keys = batch.select(*BATCH_KEY).distinct()
    return number_rows(keys, BATCH_KEY, start=start, name="id").select(*BATCH_KEY, "id")


def numbered_rows(rows: DataFrame, start: int) -> DataFrame:
    """Fact rows (with batch key) numbered after ``start`` in batch order."""
    return number_rows(rows.select(*BATCH_KEY, *FACT_VALUES), BATCH_KEY, start=start, name="id")


def batch_ledger(numbered: DataFrame) -> DataFrame:
    """Per committed batch: its row count and id range."""
    return numbered.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("id").alias("first_id"),
        F.max("id").alias("last_id"))
