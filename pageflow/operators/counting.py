"""Distinct counting with an explicit choice about NULL values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_pairs(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Distinct (group..., value) tuples; a NULL value is one value of its own."""
    return df.select(*group_cols, value_col).distinct()


def count_distinct_values(df: DataFrame, group_cols: list[str], value_col: str,
                          name: str, nulls_as_one: bool) -> DataFrame:
    """Distinct values of ``value_col`` per group.

    With ``nulls_as_one`` every NULL together counts as one more value (the
    group-then-count form); otherwise NULLs are not counted and a group that
    has only NULLs scores 0 (the ``COUNT(DISTINCT ...)`` form).

    Both plans first aggregate on (group, value), hashing on both columns, so a
    hot group spreads over many tasks; the second aggregation receives at most
    one partial count per group from each task.
    """
    if nulls_as_one:
        return (distinct_pairs(df, group_cols, value_col)
                .groupBy(*group_cols).agg(F.count(F.lit(1)).alias(name)))
    return df.groupBy(*group_cols).agg(F.count_distinct(F.col(value_col)).alias(name))


def count_distinct_nulls_as_one(col: Column | str) -> Column:
    """Aggregate expression: distinct values with all NULLs counting as one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))
