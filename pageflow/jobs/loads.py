"""Table loads and resets: ``(spark, tables_dir) -> DataFrame``.

Jobs that change tables work on copies in a writable warehouse folder (see
:mod:`pageflow.jobs.workspace`); each returns what it wrote, read back.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageflow.jobs.sqltext import FACT_RULES_SQL
from pageflow.jobs.workspace import warehouse_for, working_table
from pageflow.operators.dedupe import distinct_by
from pageflow.operators.integrity import insert_ignore
from pageflow.operators.numbering import max_or_zero, number_rows
from pageflow.plans import generate, lines, loads
from pageflow.schemas import (
    DEVICE_LOOKUP,
    DEVICE_NAMES,
    FACT_COLUMNS,
    PAGE_DIM,
    PAGEVIEW_FACT,
    PAGEVIEW_LINE,
    RAW_COLUMNS,
    RAW_PAGEVIEW,
)
from pageflow.sinks import files
from pageflow.sinks.commit import (
    commit_per_key,
    commit_segment,
    commit_together,
    read_ledgers,
    recover,
    replace_table,
    replace_tables,
)
from pageflow.sinks.jdbc import jdbc_append, jdbc_read
from pageflow.sinks.layout import clustered_write
from pageflow.sources.tables import read_parquet, read_table, scan_table, table_path

LOG = logging.getLogger(__name__)

FACT_CHUNK_ROWS = 200
RAW_CHUNK_ROWS = 100

LEDGER_SCHEMA = T.StructType([
    T.StructField("row_count", T.LongType()), T.StructField("first_id", T.LongType()),
    T.StructField("last_id", T.LongType()), T.StructField("ledger_batch_id", T.LongType())])


def scan_pageview_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact table exactly as stored, with its declared types."""
    return scan_table(spark, root, "pageview_fact")


SCAN_TABLE_SQL = """
SELECT id, user_id, page_id, country, device_id, created_at, duration_ms FROM pageview_fact
"""


def _batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pageview_batch")


def validate_pageview_batches(spark: SparkSession, root: str,
                              warehouse: str | None = None) -> DataFrame:
    """Verdict per incoming batch; bad rows of rejected batches are quarantined."""
    wh = warehouse_for(spark, "validate-pageview-batches", warehouse)
    checked = loads.checked_rows(_batches(spark, root), read_table(spark, root, "page_dim"))
    checked = checked.checkpoint(eager=True)
    verdicts = loads.batch_verdicts(checked).checkpoint(eager=True)
    commit_segment(loads.quarantine_rows(checked, verdicts),
                   table_path(wh, "pageview_batch_quarantine"), f"check-{uuid.uuid4().hex[:8]}")
    return verdicts


_BAD_ROW_SQL = " OR ".join(f"({cond})" for _, cond in FACT_RULES_SQL) + \
    " OR (page_id IS NOT NULL AND page_id NOT IN (SELECT id FROM page_dim))"

VALIDATE_PAGEVIEW_BATCHES_SQL = f"""
SELECT batch_id, count(DISTINCT row_no) AS row_count,
       CAST(count(*) // count(DISTINCT row_no) AS BIGINT) AS copies,
       count(DISTINCT row_no) FILTER (WHERE {_BAD_ROW_SQL}) AS bad_rows,
       count(DISTINCT row_no) FILTER (WHERE {_BAD_ROW_SQL}) = 0 AS accepted
FROM pageview_batch GROUP BY batch_id
"""


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for the distinct batch rows after the fact table's largest id."""
    start = max_or_zero(read_table(spark, root, "pageview_fact"), "id")
    return loads.assign_ids(_batches(spark, root), start)


ASSIGN_IDS_SQL = """
SELECT batch_id, row_no,
       (SELECT coalesce(max(id), 0) FROM pageview_fact) + row_number() OVER (ORDER BY batch_id, row_no)
       AS id
FROM (SELECT DISTINCT batch_id, row_no FROM pageview_batch)
"""


def batch_append(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append every batch row as given (copies and bad rows included) with new
    ids, in files of at most 200 rows; returns the appended rows."""
    wh = warehouse_for(spark, "batch-append", warehouse)
    path = working_table(spark, root, "pageview_fact", wh)
    start = max_or_zero(read_parquet(spark, path, PAGEVIEW_FACT), "id")
    numbered = loads.numbered_rows(_batches(spark, root), start).select(*FACT_COLUMNS)
    segment = f"append-{uuid.uuid4().hex[:12]}"
    commit_segment(numbered, path, segment, max_records_per_file=FACT_CHUNK_ROWS)
    return read_parquet(spark, f"{path}/seg-{segment}", PAGEVIEW_FACT)


BATCH_APPEND_SQL = """
SELECT (SELECT coalesce(max(id), 0) FROM pageview_fact)
         + row_number() OVER (ORDER BY batch_id, row_no) AS id,
       user_id, page_id, country, device_id, created_at, duration_ms
FROM pageview_batch
"""


def _append_accepted(spark: SparkSession, root: str, path: str
                     ) -> tuple[DataFrame, DataFrame]:
    """Append the accepted, not yet committed batches to the fact table at
    ``path``, one all-or-nothing segment per batch in batch order. Returns the
    verdict of every batch with the ledger of the committed ones."""
    checked = loads.checked_rows(_batches(spark, root), read_table(spark, root, "page_dim"))
    verdicts = loads.batch_verdicts(checked).checkpoint(eager=True)
    done = read_ledgers(spark, path, LEDGER_SCHEMA).select(
        F.col("ledger_batch_id").alias("batch_id"), "first_id", "last_id")
    todo = (verdicts.where("accepted").select("batch_id")
            .join(done.select("batch_id"), "batch_id", "left_anti"))
    rows = loads.distinct_batch_rows(_batches(spark, root)).join(todo, "batch_id", "left_semi")
    start = max_or_zero(read_parquet(spark, path, PAGEVIEW_FACT), "id")
    numbered = loads.numbered_rows(rows, start)
    commit_per_key(numbered.select("batch_id", *FACT_COLUMNS), loads.batch_ledger(numbered), path,
                   max_records_per_file=FACT_CHUNK_ROWS)
    return verdicts, numbered


def atomic_append(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append each valid batch all or nothing; bad batches leave no row behind
    and replayed batches change nothing."""
    wh = warehouse_for(spark, "atomic-append", warehouse)
    path = working_table(spark, root, "pageview_fact", wh)
    verdicts, _ = _append_accepted(spark, root, path)
    ledger = read_ledgers(spark, path, LEDGER_SCHEMA).select(
        F.col("ledger_batch_id").alias("batch_id"), "first_id", "last_id")
    return (verdicts.join(ledger, "batch_id", "left")
            .select("batch_id", "row_count", F.col("accepted").alias("committed"),
                    "first_id", "last_id"))


_ACCEPTED_ROWS_SQL = f"""
WITH bad AS (SELECT DISTINCT batch_id FROM pageview_batch WHERE {_BAD_ROW_SQL}),
rows AS (SELECT DISTINCT batch_id, row_no FROM pageview_batch
         WHERE batch_id NOT IN (SELECT batch_id FROM bad))
SELECT batch_id, row_no,
       (SELECT coalesce(max(id), 0) FROM pageview_fact)
         + row_number() OVER (ORDER BY batch_id, row_no) AS id
FROM rows
"""

ATOMIC_APPEND_SQL = f"""
WITH ids AS ({_ACCEPTED_ROWS_SQL}),
r AS (SELECT batch_id, min(id) AS first_id, max(id) AS last_id FROM ids GROUP BY batch_id)
SELECT b.batch_id, count(DISTINCT b.row_no) AS row_count, r.batch_id IS NOT NULL AS committed,
       r.first_id, r.last_id
FROM pageview_batch b LEFT JOIN r ON r.batch_id = b.batch_id
GROUP BY b.batch_id, r.batch_id, r.first_id, r.last_id
"""


def replay_batches_in_order(spark: SparkSession, root: str,
                            warehouse: str | None = None) -> DataFrame:
    """Apply the batches in batch order, each valid one appended before the next
    with ids continuing from the previous state; a restart continues with the
    first batch not yet applied."""
    wh = warehouse_for(spark, "replay-batches", warehouse)
    path = working_table(spark, root, "pageview_fact", wh)
    _append_accepted(spark, root, path)
    ledger = read_ledgers(spark, path, LEDGER_SCHEMA).select(
        F.col("ledger_batch_id").alias("batch_id"), "first_id")
    rows = (loads.distinct_batch_rows(_batches(spark, root)).select(*loads.BATCH_KEY)
            .join(ledger.select("batch_id"), "batch_id", "left_semi"))
    # Ids run consecutively over a committed batch in row_no order: a global
    # ordinal minus the ordinal of the batch's first row, so no batch has to
    # fit in one task.
    ordinal = number_rows(rows, loads.BATCH_KEY, name="ordinal")
    firsts = ordinal.groupBy("batch_id").agg(F.min("ordinal").alias("first_ordinal"))
    return (ordinal.join(firsts, "batch_id").join(ledger, "batch_id")
            .select("batch_id", "row_no",
                    (F.col("first_id") + F.col("ordinal") - F.col("first_ordinal")).alias("id")))


REPLAY_BATCHES_IN_ORDER_SQL = _ACCEPTED_ROWS_SQL


def _namespace(spark: SparkSession, warehouse: str, name: str) -> str:
    path = f"{warehouse}/{name}"
    files.mkdirs(spark, path)
    recover(spark, path)
    return path


def reset_raw_pageview_table(spark: SparkSession, root: str, warehouse: str | None = None,
                             namespace: str = "flat") -> DataFrame:
    """Recreate the flat page-view table from the given rows (one per id)."""
    wh = warehouse_for(spark, "reset-raw-pageview", warehouse)
    namespace = _namespace(spark, wh, namespace)
    rows = distinct_by(read_table(spark, root, "raw_pageview").select(*RAW_COLUMNS), ["id"])
    path = replace_table(rows, table_path(namespace, "raw_pageview"))
    return read_parquet(spark, path, RAW_PAGEVIEW)


RESET_RAW_PAGEVIEW_TABLE_SQL = """
SELECT DISTINCT id, user_id, url, country, device, created_at, duration_ms FROM raw_pageview
"""


def reset_star_tables(spark: SparkSession, root: str, warehouse: str | None = None,
                      namespace: str = "star") -> DataFrame:
    """Recreate page, device and fact tables, all three or none; the device table starts
    from the four fixed names and gains given rows whose id and name are both new."""
    wh = warehouse_for(spark, "reset-star-tables", warehouse)
    namespace = _namespace(spark, wh, namespace)
    fixed = spark.createDataFrame(DEVICE_NAMES, DEVICE_LOOKUP)
    given = read_table(spark, root, "device_lookup").withColumn("seq", F.col("id"))
    devices = fixed.unionByName(insert_ignore(fixed, given, ["id", "name"], "seq")
                                .select("id", "name"))
    tables = {
        "page": (distinct_by(read_table(spark, root, "page_dim"), ["id"]), PAGE_DIM),
        "device": (devices, DEVICE_LOOKUP),
        "fact": (distinct_by(read_table(spark, root, "pageview_fact").select(*FACT_COLUMNS),
                             ["id"]), PAGEVIEW_FACT),
    }
    replace_tables({table_path(namespace, name): df for name, (df, _) in tables.items()})
    counts = [(name, read_parquet(spark, table_path(namespace, name), schema).count())
              for name, (_, schema) in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


RESET_STAR_TABLES_SQL = """
SELECT 'page' AS table_name, count(DISTINCT id) AS row_count FROM page_dim
UNION ALL
SELECT 'device', 4 + count(*) FROM (SELECT DISTINCT id, name FROM device_lookup) d
  WHERE d.id NOT IN (1, 2, 3, 4) AND d.name NOT IN ('desktop', 'mobile', 'tablet', 'other')
UNION ALL
SELECT 'fact', count(DISTINCT id) FROM pageview_fact
"""

DEFAULT_SEED = 42
# Reference time of generated fact rows when the caller gives none.
DEFAULT_FACT_AS_OF = "2025-09-30 12:00:00"


def load_raw_pageviews(spark: SparkSession, root: str, n: int = 500, seed: int = DEFAULT_SEED,
                       warehouse: str | None = None) -> DataFrame:
    """Generate ``n`` flat-log rows and append them in files of at most 100 rows,
    all visible together or not at all; returns the appended rows."""
    wh = warehouse_for(spark, "load-raw-pageviews", warehouse)
    path = working_table(spark, root, "raw_pageview", wh)
    start = max_or_zero(read_parquet(spark, path, RAW_PAGEVIEW), "id")
    rows = generate.generate_raw_pageviews(spark, n, seed, start)
    segment = f"load-{uuid.uuid4().hex[:12]}"
    commit_segment(rows, path, segment, max_records_per_file=RAW_CHUNK_ROWS, expected_rows=n)
    LOG.info("appended %d rows to %s", n, path)
    return read_parquet(spark, f"{path}/seg-{segment}", RAW_PAGEVIEW)


def load_fact_pageviews(spark: SparkSession, root: str, n: int = 1000, seed: int = DEFAULT_SEED,
                        as_of: str = DEFAULT_FACT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Generate ``n`` fact rows and append them in files of at most 200 rows,
    all visible together or not at all; returns the appended rows."""
    wh = warehouse_for(spark, "load-fact-pageviews", warehouse)
    path = working_table(spark, root, "pageview_fact", wh)
    start = max_or_zero(read_parquet(spark, path, PAGEVIEW_FACT), "id")
    rows = generate.generate_pageview_events(spark, n, seed, as_of, start)
    segment = f"load-{uuid.uuid4().hex[:12]}"
    commit_segment(rows, path, segment, max_records_per_file=FACT_CHUNK_ROWS, expected_rows=n)
    LOG.info("appended %d rows to %s", n, path)
    return read_parquet(spark, f"{path}/seg-{segment}", PAGEVIEW_FACT)


# The flat table's rows as files loaded them: readers that declare only its own columns
# do not see where a row came from.
_LOADED = T.StructType([*RAW_PAGEVIEW.fields, *PAGEVIEW_LINE.fields[:2]])
_REJECTED = T.StructType([*PAGEVIEW_LINE.fields, T.StructField("reason", T.StringType())])
_FILES = T.StructType([T.StructField("load_id", T.LongType()), T.StructField("lines", T.LongType())])


def load_pageview_files(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append the fitting lines of delivered log files to the flat table, with ids after
    its largest, and the others, with reasons, to a rejects table.

    All lines of all new files become visible together, in both tables, or none does. A
    ledger remembers the files, so that one delivered again adds nothing. Returns every
    line loaded so far."""
    wh = warehouse_for(spark, "load-pageview-files", warehouse)
    path, rejects = working_table(spark, root, "raw_pageview", wh), table_path(wh, "pageview_line_rejects")
    done = read_ledgers(spark, path, _FILES)
    delivered = read_table(spark, root, "pageview_line").join(done, "load_id", "left_anti")
    parsed = lines.parse_lines(delivered).checkpoint()
    if not parsed.isEmpty():
        start = max_or_zero(read_parquet(spark, path, RAW_PAGEVIEW), "id")
        fitting = number_rows(parsed.where("reason is null").drop("line", "reason"), lines.LINE_KEY, start, "id")
        commit_together(wh, f"files-{uuid.uuid4().hex[:12]}", {
            path: fitting.select(*_LOADED.names),
            rejects: parsed.where("reason is not null").select(*_REJECTED.names)},
            {path: parsed.groupBy("load_id").agg(F.count("*").alias("lines"))})
    loaded = read_parquet(spark, path, _LOADED).where("load_id is not null")
    return loaded.unionByName(read_parquet(spark, rejects, _REJECTED), allowMissingColumns=True).select(
        *lines.LINE_KEY, "reason", "id", *lines.FIELDS)


LOAD_PAGEVIEW_FILES_SQL = r"""
WITH f AS (SELECT DISTINCT load_id, line_no, string_split(line, chr(9)) AS x FROM pageview_line),
v AS (SELECT load_id, line_no, len(x) AS n, list_transform(x, lambda t: nullif(t, '\N')) AS x FROM f),
r AS (SELECT *, CASE WHEN n <> 6 THEN 'fields'
        WHEN x[1] IS NOT NULL AND (NOT regexp_full_match(x[1], '-?[0-9]+') OR TRY_CAST(x[1] AS BIGINT) IS NULL)
          THEN 'user_id'
        WHEN length(x[2]) > 1024 THEN 'url' WHEN length(x[3]) > 3 THEN 'country'
        WHEN length(x[4]) > 16 THEN 'device' WHEN length(x[5]) > 32 THEN 'created_at'
        WHEN x[6] IS NOT NULL AND (NOT regexp_full_match(x[6], '-?[0-9]+') OR TRY_CAST(x[6] AS BIGINT) IS NULL)
          THEN 'duration_ms' END AS reason FROM v)
SELECT load_id, line_no, reason,
       (SELECT coalesce(max(id), 0) FROM raw_pageview) + row_number() OVER (ORDER BY load_id, line_no) AS id,
       TRY_CAST(x[1] AS BIGINT) AS user_id, x[2] AS url, x[3] AS country, x[4] AS device, x[5] AS created_at,
       TRY_CAST(x[6] AS BIGINT) AS duration_ms
FROM r WHERE reason IS NULL
UNION ALL SELECT load_id, line_no, reason, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM r WHERE reason IS NOT NULL
"""


def clustered_write_fact(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the fact table partitioned by country and sorted by time then page."""
    wh = warehouse_for(spark, "clustered-write-fact", warehouse)
    target = clustered_write(read_table(spark, root, "pageview_fact"),
                             table_path(wh, "pageview_fact_clustered"))
    return read_parquet(spark, target, PAGEVIEW_FACT)


CLUSTERED_WRITE_FACT_SQL = SCAN_TABLE_SQL


def clustered_write_pages(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rewrite the page table in the order of its URLs, over all files, so that the pages
    below one URL prefix lie together."""
    wh = warehouse_for(spark, "clustered-write-pages", warehouse)
    target = clustered_write(read_table(spark, root, "page_dim").select(*PAGE_DIM.names),
                             table_path(wh, "page_dim"), layout="url")
    return read_parquet(spark, target, PAGE_DIM)


CLUSTERED_WRITE_PAGES_SQL = "SELECT id, url_hash, url_text, created_at FROM page_dim"


def jdbc_batch_append(spark: SparkSession, root: str, url: str | None = None,
                      table: str = "PV_EVENTS", properties: dict[str, str] | None = None
                      ) -> DataFrame:
    """Append the distinct fact rows to a database table in one transaction.

    Without a ``url`` the target is a private in-memory embedded Derby
    database, visible only inside this Spark process.
    """
    if url is None:
        url = f"jdbc:derby:memory:pageflow_{uuid.uuid4().hex[:8]};create=true"
        properties = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    properties = properties or {}
    rows = distinct_by(read_table(spark, root, "pageview_fact").select(*FACT_COLUMNS), ["id"])
    jdbc_append(rows, url, table, properties, batch_size=FACT_CHUNK_ROWS)
    back = jdbc_read(spark, url, table, properties, key="id")
    upper = {c.upper(): c for c in back.columns}
    return back.select(*[F.col(upper[f.name.upper()]).cast(f.dataType).alias(f.name)
                         for f in PAGEVIEW_FACT.fields])


JDBC_BATCH_APPEND_SQL = """
SELECT DISTINCT id, user_id, page_id, country, device_id, created_at, duration_ms FROM pageview_fact
"""

# Verdict per batch as the streaming ingest records it.
STREAM_INGEST_VERDICTS_SQL = f"""
SELECT batch_id, row_count, accepted AS committed FROM ({VALIDATE_PAGEVIEW_BATCHES_SQL})
"""
