"""Dense, ordered numbering of a whole DataFrame.

``row_number()`` over an unpartitioned window sends every row to one task, and
``monotonically_increasing_id()`` alone is neither dense nor stable across
recomputation. Instead the rows are range-partitioned on the order, sorted
within each partition, tagged with (partition, position-in-partition) and
checkpointed to the shared checkpoint folder, which fixes the partitioning
and survives lost executors. Per-partition counts (one small row per
partition) give each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageflow.session import ensure_checkpoint_dir

PARTITION = "_pf_partition"
SEQUENCE = "_pf_sequence"
_SALT = "_pf_salt"
_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def range_tagged(df: DataFrame, order_by: list[str | Column],
                 partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order_by``, each row tagged with
    its partition and its sequence number there, checkpointed so that the
    assignment is fixed for every later use.

    Without ``partitions`` the range shuffle starts from the session's shuffle
    partitions and adaptive execution merges neighbouring small partitions,
    which keeps the order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # A hash of the row as last key lets range partitioning split a value shared by
    # many rows (a hot key) over several partitions. Unlike a random number it is the
    # same when a lost task runs again, so no row changes its partition then.
    salted = df.withColumn(_SALT, F.xxhash64(*df.columns))
    keys = [*order_by, _SALT]
    ranged = (salted.repartitionByRange(partitions, *keys) if partitions
              else salted.repartitionByRange(*keys))
    tagged = (ranged.sortWithinPartitions(*keys)
              .drop(_SALT)
              .withColumn(PARTITION, F.spark_partition_id())
              .withColumn(SEQUENCE, F.monotonically_increasing_id()))
    return tagged.checkpoint(eager=True)


def local_index() -> Column:
    """0-based position of a row inside its partition of :func:`range_tagged`."""
    return F.col(SEQUENCE) - F.shiftleft(F.col(PARTITION).cast("long"), _BITS)


def carry_forward(tagged: DataFrame, summary: Column, add: Callable = lambda _, new: new) -> DataFrame:
    """What earlier partitions of :func:`range_tagged` pass on to each: ``carried`` holds
    the ``summary`` of the partition before, or all earlier ones combined by ``add``.
    One small row for each partition passes through the driver."""
    rows = tagged.groupBy(PARTITION).agg(summary.alias("summary")).orderBy(PARTITION)
    carried, value = [], None
    for row in rows.collect():
        carried.append((row[PARTITION], value))
        value = add(value, row["summary"])
    schema = T.StructType([T.StructField(PARTITION, T.IntegerType()), T.StructField("carried", rows.schema["summary"].dataType)])
    return tagged.sparkSession.createDataFrame(carried, schema)


def number_rows(df: DataFrame, order_by: list[str | Column], start: int = 0,
                name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start+1, start+2, ... following ``order_by``.

    ``order_by`` should be a total order; rows that tie completely (exact
    copies) receive consecutive numbers in an arbitrary order among
    themselves. The numbering does not depend on how the input is split.
    """
    spark = df.sparkSession
    tagged = range_tagged(df, order_by, partitions)
    counts = tagged.groupBy(PARTITION).count().orderBy(PARTITION).collect()
    offsets, running = [], start
    for row in counts:
        offsets.append((int(row[PARTITION]), running))
        running += int(row["count"])
    offsets_df = spark.createDataFrame(offsets or [(0, start)], f"{PARTITION} int, _pf_offset long")
    return (tagged.join(F.broadcast(offsets_df), PARTITION)
            .withColumn(name, F.col("_pf_offset") + local_index() + 1)
            .drop(PARTITION, SEQUENCE, "_pf_offset"))


def max_before(df: DataFrame, order_col: str, value_col: str, name: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the largest ``value_col`` over all rows earlier in
    ``order_col`` order (NULL for the first row); ``order_col`` must be unique.

    Each range partition computes its running maximum locally; the maxima of
    all earlier partitions (one small row per partition) are carried in.
    """
    spark = df.sparkSession
    tagged = range_tagged(df, [order_col], partitions)
    maxima = tagged.groupBy(PARTITION).agg(F.max(value_col).alias("m")).orderBy(PARTITION).collect()
    carried, best = [], None
    for row in maxima:
        carried.append((int(row[PARTITION]), best))
        if row["m"] is not None and (best is None or row["m"] > best):
            best = row["m"]
    value_type = df.schema[value_col].dataType.simpleString()
    carry = spark.createDataFrame(carried or [(0, None)], f"{PARTITION} int, _pf_carry {value_type}")
    w = (Window.partitionBy(PARTITION).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    local = F.max(value_col).over(w)
    return (tagged.join(F.broadcast(carry), PARTITION)
            .withColumn(name, F.greatest(local, F.col("_pf_carry")))
            .drop(PARTITION, SEQUENCE, "_pf_carry"))


def max_or_zero(df: DataFrame, col: str) -> int:
    """Largest value of an integer column, 0 for an empty table."""
    row = df.agg(F.max(F.col(col)).alias("m")).collect()[0]
    return int(row["m"]) if row["m"] is not None else 0
