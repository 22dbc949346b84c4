"""Text keys: URL hashes, country and device clean-up, case-blind matching."""

from __future__ import annotations

import itertools
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


PUSHED_LETTERS = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_hash(url: Column | str) -> Column:
    """32 lower-case hex characters: the MD5 of the URL's UTF-8 bytes, exactly as
    given (case, spaces and query string included)."""
    return F.md5(_col(url))


def clean_country(country: Column | str) -> Column:
    """Country code as loaded into the star schema: trimmed and upper-cased."""
    return F.upper(F.trim(_col(country)))


def clean_device(device: Column | str) -> Column:
    """Device name as matched against the lookup: surrounding white space removed
    and lower-cased; empty text becomes NULL."""
    cleaned = F.lower(F.regexp_replace(_col(device), r"^\s+|\s+$", ""))
    return F.when(cleaned != "", cleaned)


def case_variants(value: str) -> list[str]:
    """Every spelling whose lower-case form is that of an ASCII ``value``: ``ua`` -> ua,
    uA, Ua, UA. For ``k`` that includes the Kelvin sign."""
    options = [sorted({ch.lower(), ch.upper()} | ({"\u212a"} if ch in "kK" else set())) for ch in value]
    return ["".join(p) for p in itertools.product(*options)]


def equals_ignore_case(col: Column | str, value: str) -> Column:
    """``col`` equals ``value`` ignoring case; NULL never matches.

    The test is also spelled as a list of the case variants, of the first letters where
    ``value`` is long. Spark pushes that into the Parquet scan, so row groups of other
    countries are skipped.
    """
    c = _col(col)
    exact = F.lower(c) == F.lit(value.lower())
    if not value.isascii():
        # Outside ASCII one letter's case forms need not map one to one.
        return exact
    variants = case_variants(value[:PUSHED_LETTERS])
    if len(value) <= PUSHED_LETTERS:
        return c.isin(variants) & exact
    return reduce(or_, (c.startswith(v) for v in variants)) & exact
