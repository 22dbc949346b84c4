"""Tables are Parquet: either one file ``<root>/<name>.parquet`` or a folder of
that name. Folders written by this package keep their data in committed
sub-folders (``seg-*``) and are read recursively; names starting with ``_`` or
``.`` (staging folders, load ledgers) are invisible to readers.

A folder may hold a list of parts, ``_parts.json``: data to read besides its segments,
such as a base table elsewhere, and segments to leave out because a part replaced them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageflow.schemas import SCHEMAS
from pageflow.sinks import files


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


PARTS = "_parts.json"
# Folder for rows whose partition value is NULL or empty; its files hold the column itself.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_folders(spark: SparkSession, path: str) -> list[str]:
    """The ``column=value`` folders directly inside a table's folder."""
    if not files.is_dir(spark, path):
        return []
    return [n for n in files.list_names(spark, path) if "=" in n and not n.startswith(("_", "."))]


def read_parts(spark: SparkSession, table: str) -> dict:
    """The table's list of parts: paths to read as well, and segments to leave out."""
    path = f"{table}/{PARTS}"
    return json.loads(files.read_text(spark, path)) if files.exists(spark, path) else {"parts": [], "without": []}


def part_paths(table: str, listed: dict) -> list[str]:
    return [p if ":" in p or p.startswith("/") else f"{table}/{p}" for p in listed["parts"]]


def data_paths(spark: SparkSession, table: str) -> list[str]:
    """The files and folders that make up a table."""
    listed = read_parts(spark, table) if files.is_dir(spark, table) else {"parts": [], "without": []}
    own = [table]
    if listed["without"]:
        own = [f"{table}/{n}" for n in files.list_names(spark, table)
               if n.startswith("seg-") and n not in listed["without"]]
    return own + part_paths(table, listed)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; only the selected columns are read.

    A folder partitioned into ``column=value`` folders is read with partition
    discovery, so filters on those columns prune folders; any other folder is
    read recursively (committed segments and their files)."""
    path = path.rstrip("/")
    folders = partition_folders(spark, path)
    if not folders:
        return (spark.read.schema(schema).option("recursiveFileLookup", "true")
                .parquet(*data_paths(spark, path)))
    column = folders[0].split("=")[0]
    table = spark.read.schema(schema).parquet(path).select(*schema.names)
    if f"{column}={NO_VALUE}" not in folders:
        return table
    rest = spark.read.schema(schema).parquet(f"{path}/{column}={NO_VALUE}")
    return table.where(F.col(column).isNotNull()).unionByName(rest)


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return read_parquet(spark, table_path(root, name), schema or SCHEMAS[name])


def stored_types(spark: SparkSession, path: str) -> dict[str, T.DataType]:
    """Column types as stored, merged over the footers of every file; files that
    disagree on a column's type make Spark fail here."""
    stored = (spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true")
              .parquet(*data_paths(spark, path)).schema)
    return {f.name: f.dataType for f in stored.fields}


def check_declared_types(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise when a stored column is missing or has a type other than declared.
    Columns that name folders are stored as text there and take their declared type."""
    stored = stored_types(spark, path)
    in_names = {n.split("=")[0] for n in partition_folders(spark, path)}
    problems = []
    for field in schema.fields:
        if field.name in in_names:
            continue
        actual = stored.get(field.name)
        if actual is None:
            problems.append(f"{field.name}: missing")
        elif actual != field.dataType:
            problems.append(f"{field.name}: stored {actual.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{path} does not match its declared schema: " + "; ".join(problems))


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every stored row, copies included, with the declared types; a file whose
    types disagree fails the job instead of yielding NULLs."""
    schema = SCHEMAS[name]
    path = table_path(root, name)
    check_declared_types(spark, path, schema)
    return read_parquet(spark, path, schema)
