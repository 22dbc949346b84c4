"""Text <-> time conversions for the flat page-view log."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day, optionally one space and hour:minute:second; fields other
# than the year may be unpadded (2025-9-5 1:2:3).
TEXT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime(text: Column | str) -> Column:
    """Parse log time text into a whole-second ``timestamp_ntz``.

    Anything that is not exactly ``year-month-day[ hour:minute:second]`` or that
    names an impossible date or time (31 September, hour 24, second 60) gives
    NULL instead of failing. A date alone means midnight. The result does not
    depend on the session time zone.

    Once the pattern has checked the shape, the fields are cut out with
    ``substring_index``, which needs no pattern and builds no array: Catalyst
    copies this expression into every predicate that uses the parsed time, so
    it has to be cheap.
    """
    c = _col(text)
    date, clock = F.substring_index(c, " ", 1), F.substring_index(c, " ", -1)
    has_clock = F.instr(c, " ") > 0

    def nth(part: Column, sep: str, i: int) -> Column:
        return F.substring_index(F.substring_index(part, sep, i), sep, -1).try_cast("int")

    def clock_field(i: int) -> Column:
        return F.when(has_clock, nth(clock, ":", i)).otherwise(F.lit(0))

    hour, minute, second = clock_field(1), clock_field(2), clock_field(3)
    real_clock = (hour < 24) & (minute < 60) & (second < 60)
    stamp = F.try_make_timestamp_ntz(nth(date, "-", 1), nth(date, "-", 2), nth(date, "-", 3),
                                     hour, minute, second)
    return F.when(c.rlike(TEXT_TIME_PATTERN) & real_clock, stamp)


def format_datetime(ts: Column | str) -> Column:
    """Render a zoneless time as zero-padded 24-hour ``yyyy-MM-dd HH:mm:ss`` text, cutting
    off fractions. ``date_format`` would take the time for one of the session's zone and
    move hours that this zone skips."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def start_of(unit: str, ts: Column | str) -> Column:
    """A zoneless time cut to its whole ``second`` or ``hour``, whatever the session's zone."""
    text = _col(ts).cast("string")
    cut = {"second": F.substring(text, 1, 19), "hour": F.concat(F.substring(text, 1, 13), F.lit(":00:00"))}
    return cut[unit].cast("timestamp_ntz")


def shift_seconds(ts: Column | str, seconds: Column | int) -> Column:
    n = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_add("SECOND", n, _col(ts))


def shift_days(ts: Column | str, days: Column | int) -> Column:
    n = days if isinstance(days, Column) else F.lit(days)
    return F.timestamp_add("DAY", n, _col(ts))


def timestamp_literal(value: str | _dt.datetime) -> Column:
    """A zoneless timestamp literal; Catalyst folds it, so range filters on a
    ``timestamp_ntz`` column still reach the Parquet scan."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")
