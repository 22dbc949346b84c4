"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from pageflow.functions.amounts import (
    NUMERIC_PATTERN,
    amount_sums,
    average_of,
    digits_text,
    exact_amount,
    format_amount,
    is_numeric,
    is_positive,
    numeric_amount,
    plain_decimal_text,
    total_of,
    whole_and_part,
)
from pageflow.functions.datetime import (
    format_datetime,
    parse_datetime,
    shift_days,
    shift_seconds,
    start_of,
    timestamp_literal,
)
from pageflow.functions.text import (
    case_variants,
    clean_country,
    clean_device,
    equals_ignore_case,
    url_hash,
)

__all__ = [
    "NUMERIC_PATTERN", "exact_amount", "amount_sums", "average_of", "digits_text", "total_of", "whole_and_part",
    "format_amount", "is_numeric", "is_positive", "numeric_amount",
    "plain_decimal_text", "format_datetime", "parse_datetime", "shift_days", "shift_seconds", "start_of",
    "timestamp_literal", "case_variants", "clean_country", "clean_device", "equals_ignore_case",
    "url_hash",
]
