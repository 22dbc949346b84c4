"""Converting the flat page-view log into the star schema."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.functions import clean_country, clean_device, parse_datetime, start_of, url_hash
from pageflow.operators.dedupe import distinct_by
from pageflow.operators.integrity import outside
from pageflow.operators.lookups import DEVICE_BROADCAST_LIMIT, bounded_broadcast
from pageflow.operators.numbering import max_or_zero, number_rows
from pageflow.schemas import OTHER_DEVICE_ID, UINT32_MAX, URL_MAX_CHARS


def usable_url(col: str = "url") -> Column:
    """Present, non-empty and at most 1,024 characters."""
    c = F.col(col)
    return c.isNotNull() & (c != "") & (F.length(c) <= URL_MAX_CHARS)


def as_of_literal(as_of: str | _dt.datetime | None) -> Column:
    """A whole-second load time; the current time when none is given."""
    if as_of is None:
        return start_of("second", F.localtimestamp())
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return start_of("second", F.lit(as_of).cast("timestamp_ntz"))


def encode_device_ids(df: DataFrame, devices: DataFrame, device_col: str = "device") -> DataFrame:
    """Add ``device_id``: the lookup id of the trimmed, lower-cased name; NULL for
    NULL or empty text; ``other`` (4) for names not in the lookup."""
    lookup = bounded_broadcast(
        devices.select(F.col("name").alias("_pf_name"), F.col("id").alias("_pf_device_id")),
        DEVICE_BROADCAST_LIMIT)
    cleaned = df.withColumn("_pf_clean", clean_device(device_col))
    joined = cleaned.join(lookup, cleaned["_pf_clean"] == lookup["_pf_name"], "left")
    device_id = (F.when(F.col("_pf_clean").isNull(), F.lit(None))
                 .otherwise(F.coalesce(F.col("_pf_device_id"), F.lit(OTHER_DEVICE_ID))))
    return (joined.withColumn("device_id", device_id.cast("smallint"))
            .drop("_pf_clean", "_pf_name", "_pf_device_id"))


def encode_devices(raw: DataFrame, devices: DataFrame) -> DataFrame:
    rows = distinct_by(raw.select("id", "device"), ["id"])
    return encode_device_ids(rows, devices).select("id", "device", "device_id")


def new_page_rows(urls: DataFrame, pages: DataFrame, as_of, order: list[str] | None = None,
                  extra: list[str] | None = None) -> DataFrame:
    """Page rows for the distinct ``url`` values of ``urls`` not yet in ``pages``
    (exact match), numbered after the largest existing id in ``order``."""
    unknown = urls.join(pages.select(F.col("url_text").alias("url")), "url", "left_anti")
    numbered = number_rows(unknown, order or ["url"], start=max_or_zero(pages, "id"), name="id")
    return numbered.select("id", url_hash("url").alias("url_hash"), F.col("url").alias("url_text"),
                           as_of_literal(as_of).alias("created_at"), *(extra or []))


def build_page_dim(raw: DataFrame, pages: DataFrame, as_of=None) -> DataFrame:
    """The page table plus one row per new usable URL of the log: known URLs keep
    their ids; new ones get ids after the largest in binary URL order, the MD5
    hash and the load time."""
    urls = raw.select("url").where(usable_url()).distinct()
    return pages.select("id", "url_hash", "url_text", "created_at").unionByName(
        new_page_rows(urls, pages, as_of))


def incremental_new_pages(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """New pages as the log is replayed day by day: each URL first seen on a day
    (not in ``pages``, which needs ``id`` and ``url_text``) gets an id after those of
    earlier days, in binary URL order within the day. Numbering on (first_day, url)
    gives exactly the ids that processing the days one after another would give."""
    dated = (raw.select("url", F.to_date(parse_datetime("created_at")).alias("day"))
             .where(usable_url() & F.col("day").isNotNull()))
    first = dated.groupBy("url").agg(F.min("day").alias("first_day"))
    unknown = first.join(pages.select(F.col("url_text").alias("url")), "url", "left_anti")
    numbered = number_rows(unknown, ["first_day", "url"], start=max_or_zero(pages, "id"), name="id")
    return numbered.select("id", F.col("url").alias("url_text"), url_hash("url").alias("url_hash"),
                           "first_day")


REASON_ORDER = ["country", "created_at", "duration_ms", "url", "user_id"]


def normalized_rows(raw: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per raw id with cleaned values and the rules it breaks (ascending)."""
    rows = distinct_by(raw, ["id"])
    cleaned = encode_device_ids(rows, devices).select(
        "id", "user_id", "url", clean_country("country").alias("country"), "device_id",
        parse_datetime("created_at").alias("created_at"), "duration_ms")
    checks = {
        "country": ~F.coalesce(F.col("country").rlike(r"^[A-Z]{2}\z"), F.lit(False)),
        "created_at": F.col("created_at").isNull(),
        "duration_ms": outside("duration_ms", 0, UINT32_MAX),
        "url": ~usable_url(),
        "user_id": outside("user_id", 0, UINT32_MAX),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in REASON_ORDER]))
    return cleaned.withColumn("reasons", reasons)


def normalize_pageviews(raw: DataFrame, pages: DataFrame, devices: DataFrame, as_of=None
                        ) -> tuple[DataFrame, DataFrame]:
    """Flat log to star schema. Returns (rows, new_pages): ``rows`` has the fact
    columns plus ``reasons`` (empty when accepted; page_id NULL when rejected),
    ``new_pages`` the page rows to append for URLs of accepted rows not yet in
    the page table."""
    rows = normalized_rows(raw, devices).checkpoint(eager=True)
    accepted = rows.where(F.size("reasons") == 0)
    new_pages = new_page_rows(accepted.select("url").distinct(), pages, as_of)
    # Should two pages share a URL, the one with the smaller id counts.
    known = pages.groupBy(F.col("url_text").alias("url")).agg(F.min("id").alias("page_id"))
    lookup = known.unionByName(
        new_pages.select(F.col("url_text").alias("url"), F.col("id").alias("page_id")))
    columns = ["id", "user_id", "page_id", "country", "device_id", "created_at", "duration_ms",
               "reasons"]
    rejected = rows.where(F.size("reasons") > 0).withColumn("page_id", F.lit(None).cast("long"))
    out = accepted.join(lookup, "url", "left").select(*columns).unionByName(
        rejected.select(*columns))
    return out, new_pages


def rejects_by_reason(raw: DataFrame, devices: DataFrame) -> DataFrame:
    """How many distinct flat-log rows fail each rule of the star schema (a row
    failing several rules counts once for each)."""
    rows = normalized_rows(raw, devices)
    return (rows.select(F.explode("reasons").alias("reason")).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows")))
