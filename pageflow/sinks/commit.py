"""All-or-nothing table writes by staging and renaming.

A table written here is a folder. ``replace_table`` writes the complete new
table next to the old one and swaps it in; the previous version is kept aside
(``<table>.replaced-<id>``) rather than deleted. Several tables can be replaced
together. The renames of a swap are journalled, so that after a failure or a crash
at any point the old tables come back. ``commit_segment`` adds rows to a
table: the rows (and an optional ledger of what they represent) are written
to a hidden staging folder inside the table, checked, and made visible by one
rename. A segment name that already exists is a replay and changes nothing.
This relies on one writer per table and a file system with atomic rename.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pageflow.sinks import files
from pageflow.sources.tables import PARTS, part_paths, read_parquet, read_parts

LEDGER = "_ledger"
JOURNAL = "_moves-"


def _stage_id() -> str:
    return uuid.uuid4().hex[:12]


def _undo(spark: SparkSession, folder: str, moves: list[list[str]]) -> None:
    """Take back those of ``moves`` that were made, the last one first. A move was made
    if its source is gone and its destination there, so repeating this changes nothing."""
    for source, destination in reversed(moves):
        if files.exists(spark, f"{folder}/{destination}") and not files.exists(spark, f"{folder}/{source}"):
            files.rename(spark, f"{folder}/{destination}", f"{folder}/{source}")


def move_all(spark: SparkSession, folder: str, moves: list[list[str]]) -> None:
    """Rename every (source, destination) inside ``folder``, or none.

    The moves are written to a journal first, and deleting it commits them. A failure
    takes back what was moved; after a crash :func:`recover` does so from the journal.
    """
    journal = f"{folder}/{JOURNAL}{_stage_id()}.json"
    files.write_text(spark, journal, json.dumps(moves))
    try:
        for source, destination in moves:
            files.rename(spark, f"{folder}/{source}", f"{folder}/{destination}")
        files.delete_own(spark, journal)
    except Exception:
        _undo(spark, folder, moves)
        files.delete_own(spark, journal)
        raise


def recover(spark: SparkSession, folder: str) -> list[str]:
    """Take back moves in ``folder`` that a crash interrupted; to be run before anything
    else uses its tables. Returns the names that are as they were again. Journals are
    kept under another name."""
    restored = []
    for name in files.list_names(spark, folder):
        if name.startswith(JOURNAL) and name.endswith(".json"):
            moves = json.loads(files.read_text(spark, f"{folder}/{name}"))
            _undo(spark, folder, moves)
            files.rename(spark, f"{folder}/{name}", f"{folder}/{name}.undone")
            restored += [destination for _, destination in moves if ".replaced-" not in destination]
    return restored


def stage_table(df: DataFrame, target: str, max_records_per_file: int | None = None,
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a complete table beside ``target``."""
    stage = f"{target.rstrip('/')}.staging-{_stage_id()}"
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer.partitionBy(*partition_by).parquet(stage)
    else:
        writer.parquet(f"{stage}/seg-{_stage_id()}")
    return stage


def swap_in(spark: SparkSession, stages: dict[str, str]) -> None:
    """Put staged tables in the place of their targets (``{target: stage}``, all in one
    folder): all of them, or none. Previous versions are kept aside."""
    folders = {posixpath.dirname(path) for path in [*stages, *stages.values()]}
    if len(folders) != 1:
        raise ValueError(f"tables replaced together must share a folder, not {sorted(folders)}")
    moves = []
    for target, stage in stages.items():
        name = posixpath.basename(target)
        if files.exists(spark, target):
            moves.append([name, f"{name}.replaced-{_stage_id()}"])
        moves.append([posixpath.basename(stage), name])
    move_all(spark, folders.pop(), moves)


def replace_tables(tables: dict[str, DataFrame]) -> None:
    """Replace several tables of one folder (``{target: new content}``), all or none."""
    tables = {target.rstrip("/"): df for target, df in tables.items()}
    stages = {target: stage_table(df, target) for target, df in tables.items()}
    swap_in(next(iter(tables.values())).sparkSession, stages)


def replace_table(df: DataFrame, target: str, max_records_per_file: int | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the whole new content of ``target`` and swap it in."""
    target = target.rstrip("/")
    swap_in(df.sparkSession, {target: stage_table(df, target, max_records_per_file, partition_by)})
    return target


def refer_to_table(spark: SparkSession, source: str, target: str) -> str:
    """Create ``target`` as a table whose first rows stay where they are, at ``source``."""
    if files.exists(spark, target):
        raise FileExistsError(target)
    stage = f"{target}.staging-{_stage_id()}"
    files.mkdirs(spark, stage)
    files.write_text(spark, f"{stage}/{PARTS}", json.dumps({"parts": [files.qualified(spark, source)], "without": []}))
    files.rename(spark, stage, target)
    return target


def compact_table(spark: SparkSession, table: str, schema: T.StructType,
                  fold: Callable[[DataFrame], DataFrame]) -> None:
    """Replace everything visible in ``table`` by ``fold`` of it, written as one part.

    The new part is hidden until the list of parts, one small file, is replaced; that
    shows it and hides the old segments at the same moment. Segments committed in the
    meantime stay visible. Old segments keep their ledgers, so that replays of them
    still change nothing.
    """
    listed, segments = read_parts(spark, table), committed_segments(spark, table)
    now = part_paths(table, listed) + [f"{table}/{n}" for n in segments if n not in listed["without"]]
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*now)
    part = f"_part-{_stage_id()}"
    fold(rows).write.mode("errorifexists").parquet(f"{table}/{part}")
    files.write_text(spark, f"{table}/{PARTS}", json.dumps({"parts": [part], "without": segments}))


def committed_segments(spark: SparkSession, table: str) -> list[str]:
    return [n for n in files.list_names(spark, table) if n.startswith("seg-")]


def _stage_segment(df: DataFrame, table: str, segment: str, max_records_per_file: int | None = None,
                   ledger: DataFrame | None = None, expected_rows: int | None = None) -> str:
    spark, stage = df.sparkSession, f"{table}/_staging-{segment}-{_stage_id()}"
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(stage)
    if ledger is not None:
        ledger.write.mode("errorifexists").parquet(f"{stage}/{LEDGER}")
    if expected_rows is not None:
        written = read_parquet(spark, stage, df.schema).count()
        if written != expected_rows:
            raise RuntimeError(f"staged {written} rows for {table}, expected {expected_rows}")
    return stage


def commit_segment(df: DataFrame, table: str, segment: str,
                   max_records_per_file: int | None = None,
                   ledger: DataFrame | None = None,
                   expected_rows: int | None = None) -> bool:
    """Append ``df`` to ``table`` as segment ``segment``, all or nothing.

    Returns False (and writes nothing) when the segment was committed before.
    ``ledger`` rows are stored in the segment's hidden ``_ledger`` folder and
    become visible together with the data.
    """
    spark, table = df.sparkSession, table.rstrip("/")
    final = f"{table}/seg-{segment}"
    if files.exists(spark, final):
        return False
    stage = _stage_segment(df, table, segment, max_records_per_file, ledger, expected_rows)
    files.rename(spark, stage, final)
    return True


def stage_folders(df: DataFrame, table: str, column: str, folder: str) -> list[list[str]]:
    """Write ``df`` as ``column=value`` folders, hidden inside ``table``, and return the moves
    inside ``folder`` that put each in place of the one with its name."""
    spark, stage = df.sparkSession, f"{table}/_staging-{column}-{_stage_id()}"
    df.write.mode("errorifexists").partitionBy(column).parquet(stage)
    moves = []
    for name in files.list_names(spark, stage):
        if name.startswith(f"{column}="):
            if files.exists(spark, f"{table}/{name}"):
                moves.append([f"{table}/{name}", f"{stage}/_replaced-{name}"])
            moves.append([f"{stage}/{name}", f"{table}/{name}"])
    return [[posixpath.relpath(path, folder) for path in move] for move in moves]


def commit_together(folder: str, segment: str, tables: dict[str, DataFrame],
                    ledgers: dict[str, DataFrame] | None = None, moves: list[list[str]] = ()) -> None:
    """Append to several tables of ``folder`` (``{table: rows}``), all or none, and make
    other prepared ``moves`` along with it."""
    spark, moves = next(iter(tables.values())).sparkSession, list(moves)
    for table, rows in tables.items():
        stage = _stage_segment(rows, table, segment, ledger=(ledgers or {}).get(table))
        moves.append([posixpath.relpath(path, folder) for path in (stage, f"{table}/seg-{segment}")])
    move_all(spark, folder, moves)


def read_ledgers(spark: SparkSession, table: str, schema) -> DataFrame:
    """All ledger rows of the committed segments of ``table``, found with one
    glob listing rather than one call per segment."""
    pattern = f"{table.rstrip('/')}/seg-*/{LEDGER}"
    if not files.glob_exists(spark, pattern):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(pattern)


def commit_per_key(rows: DataFrame, ledger: DataFrame, table: str, key: str = "batch_id",
                   max_records_per_file: int | None = None) -> list[int]:
    """Append ``rows`` to ``table`` as one segment per ``key`` value, committed in
    ascending key order, each all or nothing.

    One distributed write stages every group (``partitionBy(key)``); each group's
    ledger row is moved into its staged folder, and the folder is then renamed
    into the table, so data and ledger of a group appear together. Groups whose
    segment already exists are left alone. Returns the committed key values.
    ``rows`` must not contain ``key`` among the table columns it writes.
    """
    spark = rows.sparkSession
    table = table.rstrip("/")
    stage = f"{table}/_staging-{key}-{_stage_id()}"
    writer = rows.write.mode("errorifexists").partitionBy(key)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(f"{stage}/data")
    ledger.withColumn(f"ledger_{key}", ledger[key]).write.mode("errorifexists") \
        .partitionBy(key).parquet(f"{stage}/ledger")
    prefix = f"{key}="
    values = sorted(int(n[len(prefix):]) for n in files.list_names(spark, f"{stage}/data")
                    if n.startswith(prefix))
    committed = []
    for value in values:
        final = f"{table}/seg-{key}-{value}"
        if files.exists(spark, final):
            continue
        group = f"{stage}/data/{prefix}{value}"
        files.rename(spark, f"{stage}/ledger/{prefix}{value}", f"{group}/{LEDGER}")
        files.rename(spark, group, final)
        committed.append(value)
    files.delete_own(spark, stage)
    return committed
