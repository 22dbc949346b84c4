"""Making this library importable in the Python workers of every executor."""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import lru_cache

from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def package_archive() -> str:
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    return shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="pageflow-package-"), "pageflow"), "zip",
        os.path.dirname(package), os.path.basename(package))


def ship_library(spark: SparkSession) -> None:
    """Send the package's source to the executors, once for each application."""
    context, archive = spark.sparkContext, package_archive()
    if not any(f.endswith("/pageflow.zip") for f in context.listFiles):
        context.addPyFile(archive)
