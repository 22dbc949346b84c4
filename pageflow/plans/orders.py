"""Paid-order validation, totals and report text.

An order counts for the report when its status is exactly ``paid`` (case
and spaces matter) and its amount text is a number above zero. Sums are exact
decimals, so the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.functions import (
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
from pageflow.operators.dedupe import distinct_by
from pageflow.operators.integrity import duplicate_keys

PAID = "paid"
LEGACY_TOTAL_TYPE = "decimal(38,6)"


def distinct_orders(payment: DataFrame) -> DataFrame:
    """One row per order id (repeated records are exact copies)."""
    return distinct_by(payment, ["id"])


def is_paid() -> Column:
    return F.coalesce(F.col("status") == F.lit(PAID), F.lit(False))


def is_valid() -> Column:
    """Status exactly paid and a numeric amount above zero."""
    return is_paid() & F.coalesce(is_positive("amount"), F.lit(False))


def filter_paid(payment: DataFrame) -> DataFrame:
    return distinct_orders(payment).where(is_paid()).select("id", "user_name", "amount", "status")


def numeric_amounts(payment: DataFrame) -> DataFrame:
    return distinct_orders(payment).select(
        "id", "amount", numeric_amount("amount").alias("amount_value"))


def formatted_amounts(payment: DataFrame) -> DataFrame:
    """Report text of every numeric amount."""
    return (distinct_orders(payment).where(is_numeric("amount"))
            .select("id", "amount", format_amount(exact_amount("amount")).alias("amount_text")))


def filter_valid_orders(payment: DataFrame) -> DataFrame:
    return distinct_orders(payment).where(is_valid()).select(
        "id", "user_name", "amount", numeric_amount("amount").alias("amount_value"))


def total_paid_unvalidated(payment: DataFrame) -> DataFrame:
    """Old-style total: every paid order's numeric amount, negatives included."""
    paid = distinct_orders(payment).where(is_paid()).agg(*amount_sums("amount", F.lit(True)))
    total = total_of(*whole_and_part())
    return paid.select(total.alias("total")).select(
        digits_text(F.col("total")).cast(LEGACY_TOTAL_TYPE).alias("total_paid"))


def summary_aggregates() -> list[Column]:
    """Counts and sums over distinct orders, for :func:`with_totals`."""
    valid = is_valid()
    return [F.count(F.lit(1)).alias("orders_in"), F.count_if(valid).alias("valid_orders"),
            *amount_sums("amount", valid)]


def with_totals(sums: DataFrame) -> DataFrame:
    """orders_in, valid_orders, and the exact digits of the total and the average
    (both 0 when nothing is valid)."""
    whole, part = whole_and_part()
    return sums.select("orders_in", "valid_orders", total_of(whole, part).alias("total"),
                       average_of(whole, part, F.col("valid_orders")).alias("average"))


def exact_summary(payment: DataFrame) -> DataFrame:
    """One row of counts, total and average. Partial sums are combined per task, so
    only one row per task is shuffled."""
    return with_totals(distinct_orders(payment).agg(*summary_aggregates()))


def summary_numbers(summary: DataFrame) -> DataFrame:
    """:func:`with_totals` with total and average as doubles."""
    return summary.select(
        "orders_in", "valid_orders",
        digits_text(F.col("total")).cast("double").alias("total_paid"),
        digits_text(F.col("average")).cast("double").alias("avg_amount"))


def order_summary(payment: DataFrame) -> DataFrame:
    return summary_numbers(exact_summary(payment))


def summary_lines(summary: DataFrame) -> DataFrame:
    """The four report lines from :func:`exact_summary`, as (line_no, line)."""
    lines = F.array(
        F.lit("Start report"),
        F.concat(F.lit("Valid orders: "), F.col("valid_orders").cast("string")),
        F.concat(F.lit("Total paid: "), format_amount("total")),
        F.concat(F.lit("Avg amount: "),
                 F.when(F.col("valid_orders") == 0, F.lit("N/A"))
                 .otherwise(format_amount("average"))))
    return summary.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def legacy_line(total: Column) -> Column:
    return F.concat(F.lit("Total paid = "), plain_decimal_text(total))


def legacy_report(payment: DataFrame) -> DataFrame:
    """Old one-line report: (total_paid, line)."""
    return total_paid_unvalidated(payment).select(
        "total_paid", legacy_line(F.col("total_paid")).alias("line"))


def render_report(payment: DataFrame, style: str = "new") -> DataFrame:
    """Report lines (line_no, line) in the four-line ``new`` or one-line ``old`` style."""
    if style == "new":
        return summary_lines(exact_summary(payment))
    if style == "old":
        return legacy_report(payment).select(F.lit(1).alias("line_no"), "line")
    raise ValueError(f"unknown report style {style!r}")


def payment_rejects(payment: DataFrame) -> DataFrame:
    """Orders left out of the report, each with the first rule it fails."""
    orders = distinct_orders(payment)
    reason = (F.when(F.col("status").isNull() | F.col("amount").isNull(), "missing")
              .when(F.col("status") != F.lit(PAID), "not_paid")
              .when(~is_numeric("amount"), "not_numeric")
              .when(~is_positive("amount"), "not_positive"))
    return (orders.select("id", "amount", "status", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def duplicate_payments(payment: DataFrame) -> DataFrame:
    """Order ids that arrived more than once, with the number of copies."""
    return duplicate_keys(payment.select("id"), "id")
