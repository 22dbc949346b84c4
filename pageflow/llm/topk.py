"""Exact top-k search by inner product without random access.

Vectors are dealt into blocks, and a block keeps one sorted list for each component. The
lists are read from both ends, a stretch at a time, once for all queries; each query uses
the ends that favour it. What has been read of a candidate, and the last values read for
the rest, bound the candidate's score from below and above; once few candidates can still
qualify for a query, their scores are completed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES = 16_000
QUERIES = 1_000
#: Lists are read in this many steps; candidates down to the same part of a block are completed.
STEPS = 8
#: So many queries have their bounds computed together.
BATCH = 128
FOUND = "query_row bigint, query_id bigint, vec_id bigint, score bigint"


def scaled(vector: str, factor: int = 1024) -> Column:
    """Components as whole numbers, floor(factor * x); NULL for a vector that is NULL or
    holds a NULL or non-finite component."""
    usable = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def sorted_lists(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each component the row numbers in ascending order of value, and the values."""
    components = np.ascontiguousarray(vectors.T)
    ranked = np.argsort(components, axis=1)
    return ranked, np.take_along_axis(components, ranked, axis=1).astype(np.float64)


def stretches(lists: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Reads every list from both ends, a stretch at a time, and gives after each stretch the
    depth and two tables of what is known: a row for each list read from its largest value,
    then for each read from its smallest, with a column for each vector. Values not read yet
    are the last one read in the first table, and the list's other end in the second. Both
    tables are filled in place."""
    rows, values = lists
    n = rows.shape[1]
    far = np.repeat(values[:, [0, -1]].T[:, :, None], n, axis=2)
    near = np.empty_like(far)
    done = 0
    for depth in sorted({-(-n * step // STEPS) for step in range(1, STEPS + 1)}):
        for end, (row, value) in enumerate([(rows[:, ::-1], values[:, ::-1]), (rows, values)]):
            for table in (near[end], far[end]):
                np.put_along_axis(table, row[:, done:depth], value[:, done:depth], axis=1)
            np.put_along_axis(near[end], row[:, depth:], value[:, depth - 1:depth], axis=1)
        yield depth, near.reshape(-1, n), far.reshape(-1, n)
        done = depth


def best_of_block(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its number and the ids and scores of the best ``k`` vectors other than
    the row ``own``; ties go to the smaller id. Bounds are rounded, so candidates within the
    rounding error stay; final scores are whole numbers."""
    n, lists = len(vectors), sorted_lists(vectors)
    # Positive components ask for large values, negative ones for small values.
    weights = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1).astype(np.float64)
    errors = 1e-12 * np.abs(queries) @ np.abs(lists[1][:, [0, -1]]).max(axis=1)
    waiting = np.arange(len(queries))
    for depth, near, far in stretches(lists):
        still = []
        for batch in np.split(waiting, range(BATCH, len(waiting), BATCH)):
            others = rows != own[batch, None]
            upper = weights[batch] @ near
            alive = others
            if n > k:
                lower = np.where(others, weights[batch] @ far, -np.inf)
                enough = np.partition(lower, -k, axis=1)[:, -k] - errors[batch]
                alive = others & (upper >= enough[:, None])
            ready = (alive.sum(axis=1) <= max(k, n // STEPS)) | (depth == n)
            for query, candidates in zip(batch[ready].tolist(), alive[ready], strict=True):
                left = np.flatnonzero(candidates)
                score = vectors[left] @ queries[query]
                best = np.lexsort((ids[left], -score))[:k]
                yield query, ids[left][best], score[best]
            still.append(batch[~ready])
        waiting = np.concatenate(still)
        if len(waiting) == 0:
            break


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors as rows; shorter ones end in zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, fewer than ``k``
    rows where there are fewer others. Rows without a key or with an unusable
    vector (see ``scaled``) take no part. Repeated rows are rows of their own: each
    can be found, and each query row gets its own results.
    """
    rows = (vectors.select(F.col(key).cast("bigint").alias("vec_id"), scaled(vector).alias("v"))
            .where("vec_id is not null and v is not null")
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("query", F.coalesce(is_query, F.lit(False))).checkpoint())
    size = rows.agg(F.count("*").alias("n"), F.sum(F.col("query").cast("int")).alias("q"),
                    F.max(F.size("v")).alias("width")).first()
    blocks = max(1, math.ceil(size["n"] / CANDIDATES))
    query_blocks = max(1, math.ceil((size["q"] or 0) / QUERIES))
    width = size["width"] or 0
    deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("vec_id", "v", "row", F.lit(False).alias("query"),
                             deal(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.where("query").select("vec_id", "v", "row", "query", every(blocks).alias("block"),
                                         deal(query_blocks).alias("query_block"))

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table.column("query").to_numpy()
        row, ids_all = table.column("row").to_numpy(), table.column("vec_id").to_numpy()
        v = _matrix(table.column("v").combine_chunks(), width)
        q = np.flatnonzero(asks)
        out: list[list] = [[], [], [], []]
        found = best_of_block(v[q], row[q], v[~asks], row[~asks], ids_all[~asks], k) if len(q) < len(asks) else []
        for number, near, score in found:
            asked = q[number]
            for column, values in zip(out, ([row[asked]] * len(near), [ids_all[asked]] * len(near), near, score), strict=True):
                column.extend(values)
        return pa.table([pa.array(c, pa.int64()) for c in out], ["query_row", "query_id", "vec_id", "score"])

    found = (candidates.unionByName(queries).groupBy("block", "query_block").applyInArrow(search, FOUND))
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
