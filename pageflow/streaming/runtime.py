"""Stream sources, epoch-keyed result tables and running a query to the end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from pageflow.schemas import SCHEMAS
from pageflow.sinks import files
from pageflow.sinks.commit import commit_segment, committed_segments
from pageflow.sources.tables import table_path

EPOCH = "_epoch"
SEGMENT = "epoch-"


def epoch_segment(epoch_id: int) -> str:
    """Name of the segment that holds a micro-batch's rows."""
    return f"{SEGMENT}{epoch_id:012d}"


def stream_path(spark: SparkSession, path: str) -> str:
    """A file stream reads folders; a single-file table is read through a glob
    of its own name, which matches exactly that file."""
    if files.exists(spark, path) and not files.is_dir(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``root`` as a stream, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, table_path(root, name)))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source
    allows, then stop. Progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def epoch_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's rows to ``table``
    as segment ``epoch-<id>``, tagged with the epoch; replays change nothing."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        commit_segment(batch.withColumn(EPOCH, F.lit(epoch_id).cast("long")), table,
                       epoch_segment(epoch_id))
    return write


def segment_epochs(spark: SparkSession, table: str) -> list[int]:
    """Epochs that have a segment in ``table``, ascending."""
    prefix = f"seg-{SEGMENT}"
    return sorted(int(n[len(prefix):]) for n in committed_segments(spark, table)
                  if n.startswith(prefix))


def read_segments(spark: SparkSession, table: str, epochs: list[int],
                  schema: T.StructType) -> DataFrame:
    """Rows of the given epochs' segments."""
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        *[f"{table}/seg-{epoch_segment(e)}" for e in epochs])


def read_epochs(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(EPOCH, T.LongType())])
    if not files.exists(spark, table):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("recursiveFileLookup", "true").parquet(table)


def latest_per_key(spark: SparkSession, table: str, schema: T.StructType,
                   keys: list[str]) -> DataFrame:
    """Current value of every key: the row of the latest epoch that emitted it.
    ``max_by`` is combined on the map side, so a key emitted by many epochs
    costs one partial row per task."""
    rows = read_epochs(spark, table, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), EPOCH).alias("_pf_latest"))
    return latest.select(*keys, *[F.col("_pf_latest")[v].alias(v) for v in values])


def latest_epoch(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Rows of the latest epoch only (for results rewritten whole each time); none
    when that epoch left the result empty."""
    return read_segments(spark, table, segment_epochs(spark, table)[-1:], schema)
