"""Jobs over the order records: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageflow.jobs.sqltext import numeric
from pageflow.plans import orders
from pageflow.session import new_run_dir
from pageflow.sinks.commit import replace_table
from pageflow.sinks.report import publish_lines
from pageflow.sources.tables import read_parquet, read_table


def _payment(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "payment")


_ORDERS = "(SELECT DISTINCT * FROM payment)"
_VALUE = "TRY_CAST(trim(amount) AS DOUBLE)"
_EXACT = "TRY_CAST(trim(amount) AS DECIMAL(38,12))"
_VALID = f"(status = 'paid' AND amount IS NOT NULL AND {numeric('amount')} AND {_VALUE} > 0)"


def filter_paid(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status is exactly paid."""
    return orders.filter_paid(_payment(spark, root))


FILTER_PAID_SQL = f"SELECT id, user_name, amount, status FROM {_ORDERS} WHERE status = 'paid'"


def numeric_amount(spark: SparkSession, root: str) -> DataFrame:
    """Each order's amount as a number, NULL when not numeric."""
    return orders.numeric_amounts(_payment(spark, root))


NUMERIC_AMOUNT_SQL = f"""
SELECT id, amount, CASE WHEN {numeric('amount')} THEN {_VALUE} END AS amount_value FROM {_ORDERS}
"""


def format_amount(spark: SparkSession, root: str) -> DataFrame:
    """Report text of every numeric order amount."""
    return orders.formatted_amounts(_payment(spark, root))


FORMAT_AMOUNT_SQL = f"""
SELECT id, amount,
       CASE WHEN {_EXACT} % 1 = 0 THEN CAST(CAST({_EXACT} AS DECIMAL(38,0)) AS VARCHAR)
            ELSE CAST(CAST({_EXACT} AS DECIMAL(38,2)) AS VARCHAR) END AS amount_text
FROM {_ORDERS} WHERE {numeric('amount')}
"""


def filter_valid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders the report counts: paid with a numeric amount above zero."""
    return orders.filter_valid_orders(_payment(spark, root))


FILTER_VALID_ORDERS_SQL = f"""
SELECT id, user_name, amount, {_VALUE} AS amount_value FROM {_ORDERS} WHERE {_VALID}
"""


def total_paid_unvalidated(spark: SparkSession, root: str) -> DataFrame:
    """Old-style total of every paid order's amount, negatives included."""
    return orders.total_paid_unvalidated(_payment(spark, root))


TOTAL_PAID_UNVALIDATED_SQL = f"""
SELECT CAST(coalesce(sum(CASE WHEN {numeric('amount')} THEN {_EXACT} END), 0) AS DECIMAL(38,6))
       AS total_paid
FROM {_ORDERS} WHERE status = 'paid'
"""


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders in, and count, total and average of the valid paid ones."""
    return orders.order_summary(_payment(spark, root))


ORDER_SUMMARY_SQL = f"""
SELECT count(*) AS orders_in, count(*) FILTER (WHERE {_VALID}) AS valid_orders,
       CAST(coalesce(sum({_EXACT}) FILTER (WHERE {_VALID}), 0) AS DOUBLE) AS total_paid,
       coalesce(CAST(sum({_EXACT}) FILTER (WHERE {_VALID}) AS DOUBLE)
                / nullif(count(*) FILTER (WHERE {_VALID}), 0), 0) AS avg_amount
FROM {_ORDERS}
"""


def render_report(spark: SparkSession, root: str) -> DataFrame:
    """The four-line report text, not published."""
    return orders.render_report(_payment(spark, root), "new")


def _amount_text(x: str) -> str:
    return (f"(CASE WHEN ({x}) % 1 = 0 THEN CAST(CAST({x} AS DECIMAL(38,0)) AS VARCHAR) "
            f"ELSE CAST(CAST({x} AS DECIMAL(38,2)) AS VARCHAR) END)")


RENDER_REPORT_SQL = f"""
WITH s AS (
  SELECT count(*) FILTER (WHERE {_VALID}) AS n,
         coalesce(sum({_EXACT}) FILTER (WHERE {_VALID}), 0) AS t
  FROM {_ORDERS})
SELECT 1 AS line_no, 'Start report' AS line FROM s
UNION ALL SELECT 2, 'Valid orders: ' || n FROM s
UNION ALL SELECT 3, 'Total paid: ' || {_amount_text('t')} FROM s
UNION ALL SELECT 4, 'Avg amount: ' || CASE WHEN n = 0 THEN 'N/A'
   WHEN t % n = 0 THEN CAST(CAST(t / n AS DECIMAL(38,0)) AS VARCHAR)
   ELSE CAST(CAST(CAST(t AS DOUBLE) / n AS DECIMAL(38,2)) AS VARCHAR) END FROM s
"""


def paid_orders_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate, summarise, render and publish the report as one text file.

    Without ``target`` the report goes to a new folder under the session's
    shared folder. Returns the published lines.
    """
    lines = orders.render_report(_payment(spark, root), "new").checkpoint(eager=True)
    publish_lines(lines, target or f"{new_run_dir(spark, 'paid-orders-report')}/report.txt")
    return lines


PAID_ORDERS_REPORT_SQL = RENDER_REPORT_SQL


def legacy_paid_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Old unvalidated total and its one line, published as a text file."""
    report = orders.legacy_report(_payment(spark, root)).checkpoint(eager=True)
    publish_lines(report.selectExpr("1 AS line_no", "line"),
                  target or f"{new_run_dir(spark, 'legacy-paid-report')}/report.txt")
    return report


LEGACY_PAID_REPORT_SQL = f"""
WITH t AS ({TOTAL_PAID_UNVALIDATED_SQL})
SELECT total_paid,
       'Total paid = ' || regexp_replace(regexp_replace(CAST(total_paid AS VARCHAR),
                                                      '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '') AS line
FROM t
"""


def payment_rejects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Orders left out of the report with their reason, written for inspection."""
    rejects = orders.payment_rejects(_payment(spark, root))
    path = replace_table(rejects, target or f"{new_run_dir(spark, 'payment-rejects')}/rejects")
    return read_parquet(spark, path, rejects.schema)


PAYMENT_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT id, amount, status,
         CASE WHEN status IS NULL OR amount IS NULL THEN 'missing'
              WHEN status <> 'paid' THEN 'not_paid'
              WHEN NOT {numeric('amount')} THEN 'not_numeric'
              WHEN NOT ({_VALUE} > 0) THEN 'not_positive' END AS reason
  FROM {_ORDERS}) WHERE reason IS NOT NULL
"""


def duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Order ids received more than once."""
    return orders.duplicate_payments(_payment(spark, root))


DUPLICATE_PAYMENTS_SQL = """
SELECT id, count(*) AS copies FROM payment WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
