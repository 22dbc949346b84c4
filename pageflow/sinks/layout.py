"""Physical layouts that let one access path read little data.

Parquet has no secondary indexes; the equivalent is to choose how rows are
split into folders and files and in which order they are written. Folder
partitioning gives partition pruning, and sorted files give row-group min/max
statistics that the scan uses to skip row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.sinks.commit import replace_table, stage_table, swap_in
from pageflow.sources.tables import NO_VALUE

# Folder partition column and in-file sort order for each supported layout.
LAYOUTS: dict[str, tuple[str | None, list[str]]] = {
    "country_time": ("country", ["created_at", "page_id"]),
    "page_time": (None, ["page_id", "created_at"]),
    "user_time": (None, ["user_id", "created_at"]),
    "time": (None, ["created_at"]),
    "url": (None, ["url_text"]),
}


def clustered_write(df: DataFrame, target: str, layout: str = "country_time",
                    partitions: int | None = None) -> str:
    """Rewrite ``df`` at ``target`` in ``layout``, staged and swapped in so the old
    table stays readable until the new one is complete.

    Rows are range-partitioned on the folder and sort columns together, so a
    country holding a third of all rows is still split over many tasks and
    files, each covering a narrow time span; files in order of a text column each
    hold one stretch of the alphabet.

    A folder's name cannot tell an empty value from NULL. Such rows get a folder of their
    own, whose files hold the column, as :func:`pageflow.sources.tables.read_parquet` expects.
    """
    folder, order = LAYOUTS[layout]
    spark, target = df.sparkSession, target.rstrip("/")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sort(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys)

    if folder is None:
        return replace_table(sort(df, order), target)
    unnamed = F.coalesce(F.col(folder), F.lit("")) == ""
    stage = stage_table(sort(df.where(~unnamed), [folder, *order]), target, partition_by=[folder])
    rest = df.where(unnamed)
    if not rest.isEmpty():
        sort(rest, order).write.parquet(f"{stage}/{folder}={NO_VALUE}")
    swap_in(spark, {target: stage})
    return target


def bucketed_write(df: DataFrame, table: str, key: str, buckets: int,
                   sort_by: list[str] | None = None) -> str:
    """Save ``df`` as catalog table ``table`` bucketed (and sorted) by ``key``.

    Two tables bucketed the same way on their join key (for instance the fact
    table on ``page_id`` and the page table on ``id``, with the same number of
    buckets) are joined without shuffling either side: each task reads the
    matching bucket of both. The table lives in the session catalog's
    warehouse; the write fails if the table exists.
    """
    (df.write.mode("errorifexists").bucketBy(buckets, key)
     .sortBy(*(sort_by or [key])).saveAsTable(table))
    return table
