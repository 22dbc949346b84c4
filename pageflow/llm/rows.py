"""Row numbers that stay the same however often a table is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_numbered(docs: DataFrame, folder: str) -> tuple[DataFrame, str]:
    """``docs`` written to ``folder`` with a number for each row, and that column's name.

    Spark splits files by the number of cores, so numbers given while reading change when
    executors come or go. Stored ones do not.
    """
    taken, name = {c.lower() for c in docs.columns}, "_row"
    while name in taken:
        name += "_"
    docs.withColumn(name, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder), name
