"""Removing repeated copies of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing the key are exact copies.

    Because the copies are identical, removing exact duplicate rows keeps one
    row per key; a plain ``distinct`` does this more cheaply than
    ``dropDuplicates(keys)``, which carries a ``first`` aggregate for every
    other column. Copies are combined on the map side before the shuffle, so
    a key with a huge number of copies still sends at most one row per task.
    ``keys`` documents the key the caller relies on; rows that share it but
    differ elsewhere would both be kept.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the DataFrame")
    return df.distinct()
