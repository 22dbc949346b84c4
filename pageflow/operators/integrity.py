"""Constraint checks as distributed jobs: unique keys, foreign keys, column
domains, restricted deletes and insert-if-absent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.schemas import UINT8_MAX, UINT32_MAX


def outside(col: str, lo: int, hi: int) -> Column:
    """True when a non-NULL value lies outside lo..hi (NULL gives false)."""
    c = F.col(col)
    return F.coalesce((c < lo) | (c > hi), F.lit(False))


def fact_rules() -> list[tuple[str, Column]]:
    """The fact table's declared column rules as (rule, broken) pairs."""
    return [
        ("country", F.col("country").isNull() | (F.length("country") > 2)),
        ("created_at", F.col("created_at").isNull()),
        ("device_id", outside("device_id", 0, UINT8_MAX)),
        ("duration_ms", outside("duration_ms", 0, UINT32_MAX)),
        ("page_id", F.col("page_id").isNull() | outside("page_id", 0, UINT32_MAX)),
        ("user_id", outside("user_id", 0, UINT32_MAX)),
    ]


def breaks_fact_rules() -> Column:
    """True when a row breaks any of :func:`fact_rules`."""
    broken = F.lit(False)
    for _, cond in fact_rules():
        broken = broken | cond
    return broken


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules a row breaks, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def domain_violations(df: DataFrame, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (key, broken rule). Rows breaking nothing are dropped before
    any rule list is built, and only violating rows are shuffled, to collapse
    copies of the same row."""
    broken = F.lit(False)
    for _, cond in rules:
        broken = broken | cond
    return (df.where(broken).select(key, F.explode(broken_rules(rules)).alias("rule"))
            .distinct())


def duplicate_keys(df: DataFrame, key: str, name: str = "copies") -> DataFrame:
    """Keys carried by two or more rows, with the number of rows; NULL keys are
    not reported. The count is combined on the map side, so a key with a
    third of all rows costs one partial count per task."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1))


def missing_references(child: DataFrame, child_key: str, parent: DataFrame,
                       parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key.

    The distinct child keys are checked first, so the big child table is never
    shuffled by its (skewed) key: only the few orphan keys are joined back,
    and adaptive execution broadcasts them when they are small.
    """
    keys = child.select(F.col(child_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = keys.join(parent.select(F.col(parent_key).alias("_k")), "_k", "left_anti")
    return child.join(orphans, child[child_key] == orphans["_k"], "left_semi")


def unreferenced(parent: DataFrame, parent_key: str, child: DataFrame,
                 child_key: str) -> DataFrame:
    """Parent rows that no child row refers to."""
    used = child.select(F.col(child_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return parent.join(used, parent[parent_key] == used["_k"], "left_anti")


def reference_counts(parent_ids: DataFrame, child: DataFrame, child_key: str,
                     child_id: str, name: str) -> DataFrame:
    """For each requested parent id, how many distinct child rows refer to it."""
    counts = (child.join(parent_ids, child[child_key] == parent_ids["page_id"], "left_semi")
              .groupBy(F.col(child_key).alias("page_id"))
              .agg(F.count_distinct(child_id).alias(name)))
    return parent_ids.join(counts, "page_id", "left").fillna(0, subset=[name])


def insert_ignore(table: DataFrame, candidates: DataFrame, keys: list[str],
                  order_col: str) -> DataFrame:
    """Rows of ``candidates`` to insert, ``INSERT IGNORE`` style.

    Candidates are taken in ``order_col`` order; one is inserted when none of
    its ``keys`` matches an existing row or a candidate inserted before it.
    Existing rows win. Collisions with the table go first, one anti join per
    key. The rest is resolved exactly in rounds: a remaining candidate that
    comes first in every one of its key groups is certainly inserted, and the
    remaining candidates sharing a key with it are certainly not. Each round
    removes at least the earliest remaining candidate, so the loop ends; chains
    of collisions only add rounds.
    """
    rows = candidates
    for key in keys:
        rows = rows.join(table.select(key).where(F.col(key).isNotNull()), key, "left_anti")
    inserted = None
    remaining = rows
    while True:
        remaining = remaining.checkpoint(eager=True)
        if remaining.isEmpty():
            break
        winners = remaining
        for key in keys:
            # The earliest candidate of each key value; min is combined on the
            # map side, so many candidates sharing a value never meet in one task.
            firsts = remaining.groupBy(F.col(key).alias("_pf_key")).agg(
                F.min(order_col).alias("_pf_first"))
            winners = (winners.join(firsts, F.col(key).eqNullSafe(F.col("_pf_key")))
                       .where(F.col(order_col) == F.col("_pf_first"))
                       .drop("_pf_key", "_pf_first"))
        winners = winners.checkpoint(eager=True)
        inserted = winners if inserted is None else inserted.unionByName(winners)
        for key in keys:
            remaining = remaining.join(winners.select(key), key, "left_anti")
    if inserted is None:
        return rows.limit(0)
    return inserted
