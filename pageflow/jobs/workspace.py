"""Writable warehouse folders for jobs that change tables.

The jobs read their input tables from a folder that may be read-only; jobs
that append, replace or delete work on tables in a writable warehouse folder,
by default a fresh folder under the session's shared root. A table starts there as
a reference to the input, so nothing is copied.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from pageflow.session import new_run_dir
from pageflow.sinks import files
from pageflow.sinks.commit import recover, refer_to_table
from pageflow.sources.tables import table_path


def warehouse_for(spark: SparkSession, label: str, warehouse: str | None) -> str:
    """The folder to work in, after taking back what a crash left half done there."""
    if warehouse is None:
        return new_run_dir(spark, label)
    recover(spark, warehouse)
    return warehouse


def working_table(spark: SparkSession, root: str, name: str, warehouse: str) -> str:
    """Path of table ``name`` in ``warehouse``, which begins with the rows in ``root``."""
    target = table_path(warehouse, name)
    if not files.exists(spark, target):
        refer_to_table(spark, table_path(root, name), target)
    return target
