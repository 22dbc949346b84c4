"""Publishing small text reports so readers never see a partial file."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame

from pageflow.sinks import files


def publish_lines(lines: DataFrame, target: str, order_col: str = "line_no",
                  text_col: str = "line") -> str:
    """Write the report ``lines`` in ``order_col`` order as the text file ``target``.

    The text is written to a staging folder beside the target and the single
    file is then renamed over it, so readers see the old report or the whole
    new one. The target folder is created when missing; on failure the
    previous report stays. A report is bounded (a few lines), so it is written
    by one task.
    """
    spark = lines.sparkSession
    parent = posixpath.dirname(target.rstrip("/"))
    stage = f"{parent}/_staging-{posixpath.basename(target)}-{uuid.uuid4().hex[:12]}"
    files.mkdirs(spark, parent)
    (lines.repartition(1).sortWithinPartitions(order_col).select(text_col)
     .write.mode("errorifexists").text(stage))
    parts = files.data_files(spark, stage, ".txt")
    if len(parts) != 1:
        raise RuntimeError(f"expected one report file in {stage}, found {len(parts)}")
    files.replace_file(spark, parts[0], target)
    files.delete_own(spark, stage)
    return target
