"""Delivered log files: tab-separated lines to rows of the flat page-view table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.schemas import URL_MAX_CHARS

LINE_KEY = ["load_id", "line_no"]
# The fields of a line, with the longest text each may hold; None marks whole numbers.
FIELDS = {"user_id": None, "url": URL_MAX_CHARS, "country": 3, "device": 16, "created_at": 32, "duration_ms": None}
NULL_FIELD = r"\N"


def _fits(field: Column, longest: int | None) -> Column:
    if longest is not None:
        return F.length(field) <= longest
    return field.rlike(r"^-?[0-9]+\z") & field.try_cast("bigint").isNotNull()


def parse_lines(lines: DataFrame) -> DataFrame:
    """One row per line with its six values, or with the ``reason`` why it doesn't fit:
    ``fields`` for a wrong number of fields, else the first field that is no 64-bit
    number or too long. ``line`` keeps the text. Copies of a line count once."""
    parts = F.split("line", "\t")
    found = lines.select(*LINE_KEY, "line").distinct().withColumn("parts", parts)
    raw = {name: F.get("parts", F.lit(i)) for i, name in enumerate(FIELDS)}
    text = {name: F.when(field != NULL_FIELD, field) for name, field in raw.items()}
    reason = F.coalesce(F.when(F.size("parts") != len(FIELDS), "fields"), *(
        F.when(text[name].isNotNull() & ~_fits(text[name], longest), name) for name, longest in FIELDS.items()))
    values = [(text[n] if longest is not None else text[n].try_cast("bigint")).alias(n) for n, longest in FIELDS.items()]
    parsed = found.select(*LINE_KEY, "line", reason.alias("reason"), *values)
    return parsed.select(*LINE_KEY, "line", "reason", *(F.when(F.col("reason").isNull(), F.col(n)).alias(n) for n in FIELDS))
