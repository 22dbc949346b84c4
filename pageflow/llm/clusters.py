"""k-means with whole numbers, sparing most distances through a table of pivots.

Every vector's distance to a few fixed pivots is stored once. In each round the
difference between a vector's and a centroid's distance to the same pivot is a lower
bound of the distance between the two; only centroids that the bounds leave in the race
are measured, exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.session import new_run_dir

PIVOTS = 8
#: Squared distances between vectors of larger components need not fit in 64 bits.
LARGEST = 1 << 26


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    apart = points - others
    return np.einsum("ij,ij->i", apart, apart)


def nearest_centroids(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
                      pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid, the first among equals."""
    bounds = np.zeros((len(points), len(centroids)))
    for k, pivot in enumerate(pivots):
        np.maximum(bounds, np.abs(to_pivots[:, k, None] - np.sqrt(squared_distances(centroids, pivot))), out=bounds)
    label = bounds.argmin(axis=1)
    best = squared_distances(points, centroids[label])
    for number, centroid in enumerate(centroids):
        # The margin covers rounding of the square roots.
        left = np.flatnonzero(bounds[:, number] <= np.sqrt(best) * (1 + 1e-9) + 1e-9)
        found = squared_distances(points[left], centroid)
        closer = (found < best[left]) | ((found == best[left]) & (number < label[left]))
        label[left[closer]], best[left[closer]] = number, found[closer]
    return label, best


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(column), -1 if len(column) else 0)


def _whole_numbers(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point`` of the usable vectors."""

    def convert(batches):
        for batch in batches:
            points = np.floor(_matrix(batch.column("embedding"), np.float64) * scale)
            if np.abs(points).max(initial=0) > LARGEST:
                raise ValueError(f"embeddings have components beyond {LARGEST // scale}")
            flat = pa.array(points.astype(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.ListArray.from_arrays(
                    pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * size), flat)], ["vec_id", "point"])

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where((F.size("embedding") == size) & finite)
            .select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
            .mapInArrow(convert, "vec_id bigint, point array<bigint>"))


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64
                    ) -> tuple[DataFrame, DataFrame]:
    """Group ``vectors`` (``vec_id``, ``embedding``) around ``k`` centroids.

    Components x become floor(``scale`` * x). Vectors without exactly ``size`` finite
    components take no part; a component beyond a million or so is an error. The first
    centroids are the vectors whose ids, after ``1:``, have the smallest SHA-256 digests,
    fewer where there are fewer vectors. Each round moves every centroid to the floor of
    its members' mean; one without members stays.

    Returns the members (``vec_id``, ``cluster``, ``distance`` squared) and the clusters
    (``cluster``, ``centroid``, ``inertia``, the sum of its distances). Repeated rows are
    members like others; other columns are ignored.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "clusters")
    _whole_numbers(vectors, size, scale).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    order = F.sha2(F.concat_ws(":", F.lit("1"), "vec_id").cast("binary"), 256)
    first = [r.point for r in points.orderBy(order, "point").limit(k).collect()]
    centroids = np.array(first, np.int64).reshape(len(first), size)
    pivots = centroids[:PIVOTS].copy()

    def measure(batches):
        for batch in batches:
            rows = _matrix(batch.column("point"), np.int64)
            table = np.sqrt([squared_distances(rows, p) for p in pivots]).reshape(len(pivots), len(rows)).T
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(pivots))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(table.ravel()))],
                ["vec_id", "point", "to_pivots"])

    points.mapInArrow(measure, "vec_id bigint, point array<bigint>, to_pivots array<double>").write.parquet(
        f"{folder}/table")
    table = spark.read.parquet(f"{folder}/table")

    def assigned(batch, centroids):
        rows = _matrix(batch.column("point"), np.int64)
        return rows, *nearest_centroids(rows, _matrix(batch.column("to_pivots"), np.float64), centroids, pivots)

    def sums(centroids):
        def add(batches):
            total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                rows, label, _ = assigned(batch, centroids)
                np.add.at(total, label, rows)
                count += np.bincount(label, minlength=len(centroids))
            cluster, place = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.ravel()) for a in (cluster, place, total, np.repeat(count, size))],
                ["cluster", "place", "total", "n"])
        return add

    for _ in range(rounds if len(centroids) else 0):
        partial = table.mapInArrow(sums(centroids), "cluster bigint, place bigint, total bigint, n bigint")
        moved = centroids.copy()
        for r in (partial.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                                          F.sum("n").alias("n")).where("n > 0").collect()):
            moved[r.cluster, r.place] = int(r.total) // r.n
        centroids = moved

    def label(batches):
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    table.mapInArrow(label, "vec_id bigint, cluster int, distance bigint").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("inertia"))
    final = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    return members, final.join(inertia, "cluster", "left").fillna(0, ["inertia"])
