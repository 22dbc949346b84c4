"""Streaming jobs: ``(spark, tables_dir) -> DataFrame``.

Each job reads its input table as a stream, processes everything available
(``availableNow``, at most ``max_files_per_trigger`` new files per micro-batch
when given) and returns its result table read back. Outputs and
checkpoints live in a warehouse folder, by default a fresh folder under the
session's shared root; passing the same ``warehouse`` again resumes from the
saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageflow.jobs.workspace import warehouse_for, working_table
from pageflow.operators.integrity import broken_rules, fact_rules
from pageflow.operators.lookups import broadcast_top, page_urls
from pageflow.operators.numbering import max_or_zero
from pageflow.operators.ranking import top_k
from pageflow.plans import loads, normalize, orders
from pageflow.plans.pageviews import DEFAULT_COUNTRY, DEFAULT_RANGE, in_time_range
from pageflow.functions import equals_ignore_case, start_of
from pageflow.schemas import FACT_COLUMNS, PAGE_DIM, PAGEVIEW_BATCH, PAGEVIEW_FACT
from pageflow.sinks import files
from pageflow.sinks.commit import commit_per_key, commit_segment, read_ledgers
from pageflow.sinks.report import publish_lines
from pageflow.sources.tables import read_parquet, read_table, table_path
from pageflow.streaming.runtime import (
    epoch_segment,
    epoch_writer,
    latest_epoch,
    latest_per_key,
    read_segments,
    run_until_caught_up,
    segment_epochs,
    stream_table,
)


def _paths(spark: SparkSession, label: str, warehouse: str | None) -> tuple[str, str]:
    wh = warehouse_for(spark, label, warehouse)
    return wh, f"{wh}/_checkpoints"


def stream_dedupe_pageviews(spark: SparkSession, root: str, warehouse: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each view id through once, however late its copies arrive.

    The seen ids are kept in the streaming state store (no watermark, so no
    copy is ever let through twice); the file sink commits each micro-batch
    exactly once through its metadata log.
    """
    wh, ck = _paths(spark, "stream-dedupe", warehouse)
    out = table_path(wh, "pageview_fact_deduped")
    views = stream_table(spark, root, "pageview_fact", max_files_per_trigger).dropDuplicates(
        ["id"])
    run_until_caught_up(views.writeStream.format("parquet").option("path", out)
                        .outputMode("append"), f"{ck}/dedupe")
    return spark.read.schema(PAGEVIEW_FACT).parquet(out)


def stream_domain_violations(spark: SparkSession, root: str, warehouse: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every (id, broken rule) to a quarantine table once."""
    wh, ck = _paths(spark, "stream-violations", warehouse)
    out = table_path(wh, "pageview_quarantine")
    violations = (stream_table(spark, root, "pageview_fact", max_files_per_trigger)
                  .select("id", F.explode(broken_rules(fact_rules())).alias("rule"))
                  .dropDuplicates(["id", "rule"]))
    run_until_caught_up(violations.writeStream.format("parquet").option("path", out)
                        .outputMode("append"), f"{ck}/violations")
    return spark.read.schema("id bigint, rule string").parquet(out)


_PAGE_USERS = T.StructType([T.StructField("page_id", T.LongType()),
                            T.StructField("unique_users", T.LongType())])


def stream_unique_users_by_page(spark: SparkSession, root: str, warehouse: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct visitors per page (anonymous as one), updated per micro-batch.

    State holds the distinct (page, user) pairs, keyed by both, so a hot page is
    spread over all state partitions; only changed page counts are emitted.
    """
    wh, ck = _paths(spark, "stream-unique-users", warehouse)
    out = table_path(wh, "unique_users_by_page")
    counts = (stream_table(spark, root, "pageview_fact", max_files_per_trigger)
              .dropDuplicates(["page_id", "user_id"])
              .groupBy("page_id").agg(F.count(F.lit(1)).alias("unique_users")))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(epoch_writer(out)),
                        f"{ck}/unique-users")
    return latest_per_key(spark, out, _PAGE_USERS, ["page_id"])


_HOUR_VIEWS = T.StructType([T.StructField("hour_start", T.TimestampNTZType()),
                            T.StructField("page_id", T.LongType()),
                            T.StructField("views", T.LongType())])
_HOUR_USERS = T.StructType([T.StructField("hour_start", T.TimestampNTZType()),
                            T.StructField("page_id", T.LongType()),
                            T.StructField("unique_users", T.LongType())])


def stream_hourly_page_views(spark: SparkSession, root: str, warehouse: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Views and distinct visitors per page and event-time hour; late views
    update their own hour and none is dropped (no watermark).

    Two queries share the source: one de-duplicates view ids, the other
    (hour, page, user) triples; each keeps only a running count per hour and
    page besides its de-duplication state.
    """
    wh, ck = _paths(spark, "stream-hourly", warehouse)
    views_out, users_out = table_path(wh, "hourly_views"), table_path(wh, "hourly_users")
    hour = start_of("hour", "created_at").alias("hour_start")
    source = stream_table(spark, root, "pageview_fact", max_files_per_trigger)
    views = (source.select("id", hour, "page_id").dropDuplicates(["id"])
             .groupBy("hour_start", "page_id").agg(F.count(F.lit(1)).alias("views")))
    users = (source.select(hour, "page_id", "user_id")
             .dropDuplicates(["hour_start", "page_id", "user_id"])
             .groupBy("hour_start", "page_id").agg(F.count(F.lit(1)).alias("unique_users")))
    run_until_caught_up(views.writeStream.outputMode("update")
                        .foreachBatch(epoch_writer(views_out)), f"{ck}/views")
    run_until_caught_up(users.writeStream.outputMode("update")
                        .foreachBatch(epoch_writer(users_out)), f"{ck}/users")
    keys = ["hour_start", "page_id"]
    return (latest_per_key(spark, views_out, _HOUR_VIEWS, keys)
            .join(latest_per_key(spark, users_out, _HOUR_USERS, keys), keys, "full")
            .select("hour_start", "page_id", F.coalesce("views", F.lit(0)).alias("views"),
                    F.coalesce("unique_users", F.lit(0)).alias("unique_users")))


_TOP = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                     T.StructField("unique_users", T.LongType()),
                     T.StructField("rank", T.IntegerType())])


def stream_top_pages(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY,
                     lo: str = DEFAULT_RANGE[0], hi: str = DEFAULT_RANGE[1], k: int = 5,
                     warehouse: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Top ``k`` pages by distinct visitors for one country and range, re-ranked
    after every micro-batch from the running per-page counts."""
    wh, ck = _paths(spark, "stream-top-pages", warehouse)
    out = table_path(wh, "top_pages")
    pages = read_table(spark, root, "page_dim")
    counts = (stream_table(spark, root, "pageview_fact", max_files_per_trigger)
              .where(equals_ignore_case("country", country) & in_time_range("created_at", lo, hi))
              .dropDuplicates(["page_id", "user_id"])
              .groupBy("page_id").agg(F.count(F.lit(1)).alias("unique_users")))
    write = epoch_writer(out)

    def rank(batch: DataFrame, epoch_id: int) -> None:
        ranked = top_k(batch, k, [F.desc("unique_users"), F.asc("page_id")])
        write(broadcast_top(ranked, k).join(page_urls(pages), "page_id")
              .select("page_id", "url", "unique_users", "rank"), epoch_id)

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(rank),
                        f"{ck}/top-pages")
    return latest_epoch(spark, out, _TOP)


_SUMMARY = T.StructType([T.StructField("orders_in", T.LongType()),
                         T.StructField("valid_orders", T.LongType()),
                         T.StructField("total_paid", T.DoubleType()),
                         T.StructField("avg_amount", T.DoubleType())])


def stream_paid_orders_summary(spark: SparkSession, root: str, warehouse: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """The paid-orders summary kept current as orders arrive; the four-line
    report is republished atomically after every micro-batch."""
    wh, ck = _paths(spark, "stream-paid-orders", warehouse)
    out, report = table_path(wh, "order_summary"), f"{wh}/report/report.txt"
    summary = (stream_table(spark, root, "payment", max_files_per_trigger)
               .dropDuplicates(["id"]).agg(*orders.summary_aggregates()))
    write = epoch_writer(out)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        exact = orders.with_totals(batch).checkpoint(eager=True)
        write(orders.summary_numbers(exact), epoch_id)
        publish_lines(orders.summary_lines(exact), report)

    run_until_caught_up(summary.writeStream.outputMode("complete").foreachBatch(publish),
                        f"{ck}/summary")
    return latest_epoch(spark, out, _SUMMARY)


LEDGER_SCHEMA = T.StructType([
    T.StructField("row_count", T.LongType()), T.StructField("first_id", T.LongType()),
    T.StructField("last_id", T.LongType()), T.StructField("ledger_batch_id", T.LongType())])
_VERDICT = T.StructType([T.StructField("batch_id", T.LongType()),
                         T.StructField("row_count", T.LongType()),
                         T.StructField("committed", T.BooleanType())])


def stream_ingest_pageview_batches(spark: SparkSession, root: str, warehouse: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Load incoming batches into the fact table, each batch all or nothing.

    The stream only stores arriving rows, since a batch may be spread over many
    micro-batches. Once it has caught up, :func:`settle_batches` judges every new
    batch on all its rows. A batch is judged once: a replay adds nothing, and rows
    that first arrive after their batch was judged go to the quarantine table with
    the reason ``late``, whatever the verdict was.
    """
    wh, ck = _paths(spark, "stream-ingest", warehouse)
    arrivals = table_path(wh, "pageview_batch_arrivals")

    def store(batch: DataFrame, epoch_id: int) -> None:
        commit_segment(batch, arrivals, epoch_segment(epoch_id))

    source = stream_table(spark, root, "pageview_batch", max_files_per_trigger)
    run_until_caught_up(source.writeStream.foreachBatch(store), f"{ck}/ingest")
    settle_batches(spark, wh, read_table(spark, root, "page_dim"))
    return read_parquet(spark, table_path(wh, "batch_verdicts"), _VERDICT)


def settle_batches(spark: SparkSession, wh: str, pages: DataFrame) -> None:
    """Judge the stored batches that have no verdict yet and carry the verdicts out.

    Verdicts are written first and the quarantine segment of the same name last, so
    a run that stopped in between is finished from its own verdicts before newer
    arrivals are judged.
    """
    arrivals, verdict_out, quarantine = (table_path(wh, name) for name in (
        "pageview_batch_arrivals", "batch_verdicts", "pageview_batch_quarantine"))
    arrived = segment_epochs(spark, arrivals)
    judged = segment_epochs(spark, verdict_out)
    finished = segment_epochs(spark, quarantine)
    ends = [e for e in judged if e not in finished]
    if arrived and (not judged or arrived[-1] > judged[-1]):
        ends.append(arrived[-1])
    for end in ends:
        before = max((e for e in judged if e < end), default=-1)
        rows = read_segments(spark, arrivals, [e for e in arrived if before < e <= end],
                             PAGEVIEW_BATCH)
        known = read_segments(spark, verdict_out, [e for e in judged if e < end], _VERDICT)
        checked = loads.checked_rows(rows, pages).checkpoint(eager=True)
        new = loads.batch_verdicts(checked).join(known, "batch_id", "left_anti")
        commit_segment(new.select("batch_id", "row_count", F.col("accepted").alias("committed")),
                       verdict_out, epoch_segment(end))
        verdicts = read_segments(spark, verdict_out, [end], _VERDICT)
        _append_committed(spark, checked, verdicts, table_path(wh, "pageview_fact"))
        earlier = read_segments(spark, arrivals, [e for e in arrived if e <= before],
                                PAGEVIEW_BATCH)
        late = loads.late_rows(checked, known, earlier)
        bad = loads.quarantine_rows(
            checked, verdicts.select("batch_id", F.col("committed").alias("accepted")))
        commit_segment(bad.unionByName(late), quarantine, epoch_segment(end))


def _append_committed(spark: SparkSession, checked: DataFrame, verdicts: DataFrame,
                      fact: str) -> None:
    """Append the rows of committed batches that the fact table does not hold yet."""
    done = read_ledgers(spark, fact, LEDGER_SCHEMA).select(
        F.col("ledger_batch_id").alias("batch_id"))
    todo = verdicts.where("committed").select("batch_id").join(done, "batch_id", "left_anti")
    rows = loads.distinct_batch_rows(checked).join(todo, "batch_id", "left_semi")
    start = (max_or_zero(read_parquet(spark, fact, PAGEVIEW_FACT), "id")
             if files.exists(spark, fact) else 0)
    numbered = loads.numbered_rows(rows, start)
    if not numbered.isEmpty():
        commit_per_key(numbered.select("batch_id", *FACT_COLUMNS), loads.batch_ledger(numbered),
                       fact)


_NORMALIZED = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("page_id", T.LongType()),
    T.StructField("country", T.StringType()), T.StructField("device_id", T.ShortType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("accepted", T.BooleanType())])


def stream_normalize_raw_pageviews(spark: SparkSession, root: str, warehouse: str | None = None,
                                   as_of: str = "2025-10-01 00:00:00",
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Convert arriving flat-log rows into fact rows and new pages.

    Raw ids are de-duplicated in the state store, so a repeated id is written
    once however late it comes. Per micro-batch, URLs of accepted rows that are
    not yet pages get ids after the current largest and are appended to the
    page table first; accepted rows are then appended to the fact table and
    rejected rows, with their reasons, to a rejects table. Every write is a
    segment named by the epoch, so a replayed micro-batch changes nothing and
    page ids, once given, stay.
    """
    wh, ck = _paths(spark, "stream-normalize", warehouse)
    pages_path = working_table(spark, root, "page_dim", wh)
    fact, rejects, outcome = (table_path(wh, "pageview_fact"), table_path(wh, "pageview_rejects"),
                              table_path(wh, "normalized"))
    devices = read_table(spark, root, "device_lookup")

    def convert(batch: DataFrame, epoch_id: int) -> None:
        segment = epoch_segment(epoch_id)
        # A replayed micro-batch finds its pages in the table and keeps their ids.
        pages = read_parquet(spark, pages_path, PAGE_DIM)
        rows, new_pages = normalize.normalize_pageviews(batch, pages, devices, as_of)
        rows = rows.checkpoint(eager=True)
        commit_segment(new_pages, pages_path, segment)
        commit_segment(rows.where(F.size("reasons") == 0).select(*FACT_COLUMNS), fact, segment)
        commit_segment(rows.where(F.size("reasons") > 0), rejects, segment)
        commit_segment(rows.select("id", "page_id", "country", "device_id", "created_at",
                                   (F.size("reasons") == 0).alias("accepted")), outcome, segment)

    source = stream_table(spark, root, "raw_pageview", max_files_per_trigger).dropDuplicates(
        ["id"])
    run_until_caught_up(source.writeStream.foreachBatch(convert), f"{ck}/normalize")
    return read_parquet(spark, outcome, _NORMALIZED)


# Once all input is processed, each streaming job's result equals a batch query.
STREAM_DEDUPE_PAGEVIEWS_SQL = """
SELECT DISTINCT id, user_id, page_id, country, device_id, created_at, duration_ms FROM pageview_fact
"""

STREAM_HOURLY_PAGE_VIEWS_SQL = """
SELECT CAST(date_trunc('hour', created_at) AS TIMESTAMP) AS hour_start, page_id,
       count(DISTINCT id) AS views,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS unique_users
FROM pageview_fact GROUP BY 1, 2
"""
