"""Small wrappers over the Hadoop FileSystem API of the running session, so the
same code works on local disks, HDFS and other Hadoop file systems."""

from __future__ import annotations

import os
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    return _path(spark, path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, as every machine understands it."""
    return str(_fs(spark, path).makeQualified(_path(spark, path)).toString())


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or folder; the destination must not exist."""
    if exists(spark, dst):
        raise FileExistsError(dst)
    if not _fs(spark, src).rename(_path(spark, src), _path(spark, dst)):
        raise OSError(f"could not rename {src} to {dst}")


def _local(path: str) -> str | None:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return parsed.path
    return None


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Atomically move file ``src`` over ``dst``: readers see the old or the new
    file, never neither and never part of one."""
    local_src, local_dst = _local(src), _local(dst)
    if local_src is not None and local_dst is not None:
        os.replace(local_src, local_dst)
        return
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(_path(spark, dst).toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = overwrite
    fc.rename(_path(spark, src), _path(spark, dst), options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; readers see the old file, if any, or all of the new one."""
    stage = f"{path}.new-{uuid.uuid4().hex[:12]}"
    local = _local(stage)
    if local is not None:
        with open(local, "x", encoding="utf-8") as out:
            out.write(text)
    else:
        out = _fs(spark, stage).create(_path(spark, stage), False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
    replace_file(spark, stage, path)


def read_text(spark: SparkSession, path: str) -> str:
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        return str(_jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    if not exists(spark, path):
        return []
    return sorted(s.getPath().getName() for s in _fs(spark, path).listStatus(_path(spark, path)))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a staging path that the current run created itself."""
    _fs(spark, path).delete(_path(spark, path), True)


def data_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Visible data files directly inside a folder."""
    return [f"{path.rstrip('/')}/{n}" for n in list_names(spark, path)
            if not n.startswith(("_", ".")) and n.endswith(suffix)]


def is_dir(spark: SparkSession, path: str) -> bool:
    return exists(spark, path) and bool(
        _fs(spark, path).getFileStatus(_path(spark, path)).isDirectory())


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """True when the glob ``pattern`` matches at least one path."""
    matches = _fs(spark, pattern).globStatus(_path(spark, pattern))
    return matches is not None and len(matches) > 0
