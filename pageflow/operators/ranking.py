"""Top-k, per-group top-k and global positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageflow.operators.numbering import number_rows


def top_k(df: DataFrame, k: int, order_by: list[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with their 1-based rank.

    ``order_by`` must be a total order (end with a unique key) so that ties
    are cut reproducibly. Sorting and limiting come first, so each task forwards
    at most ``k`` rows and only the ``k`` winners are numbered.
    """
    w = Window.orderBy(*order_by)
    return (df.orderBy(*order_by).limit(k)
            .withColumn(rank_name, F.row_number().over(w).cast("int")))


def top_k_per_group(df: DataFrame, group_cols: list[str], k: int, order_by: list[Column],
                    rank_name: str = "rank") -> DataFrame:
    """The best ``k`` rows of every group with their 1-based rank in the group.

    Spark inserts a partial ``WindowGroupLimit`` before the shuffle, so each
    task forwards at most ``k`` rows per group however large the group is.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= k))


def with_position(df: DataFrame, order_by: list[str | Column], name: str = "position") -> DataFrame:
    """Add the 1-based place of every row in a global order, computed without
    moving all rows into one task."""
    return number_rows(df, order_by, start=0, name=name)
