"""Exact k-means rounds on whole-number vectors, with a filter on rotated coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.storage import prepare_workers, stored

#: Rotated coordinates that are stored for each vector.
LEAD = 8
#: Components reach this far either way, so that squared distances stay exact.
LARGEST = 1 << 26
_CHUNK = 8192


class Rotation:
    """Turns vectors so that the leading coordinates hold most of their variance."""

    def __init__(self, count: int, sums: np.ndarray, products: np.ndarray):
        self.mean = sums / max(count, 1)
        covariance = products / max(count, 1) - np.outer(self.mean, self.mean)
        self.axes = np.linalg.eigh(covariance)[1][:, ::-1][:, :LEAD]

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates, and the length of what they leave out."""
        centred = vectors - self.mean
        lead = centred @ self.axes
        return lead, np.sqrt(np.maximum((centred ** 2).sum(axis=1) - (lead ** 2).sum(axis=1), 0))


def nearest(vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each vector's nearest centroid; ties go to the smaller number.

    The squared distance of the leading coordinates plus the squared difference of the rests is never above the true
    one. Centroids whose bound exceeds the distance to the most promising one are left out; the others are compared in
    whole numbers.
    """
    own_lead, own_rest = rotation.of(centroids.astype(np.float64))
    bound = ((lead[:, None, :] - own_lead[None]) ** 2).sum(axis=2) + (rest[:, None] - own_rest[None]) ** 2
    guess = bound.argmin(axis=1)
    known = ((vectors - centroids[guess]) ** 2).sum(axis=1)
    # Room for rounding, which grows with the lengths of the vectors.
    slack = 1e-9 * (1 + (lead ** 2).sum(axis=1) + rest ** 2)[:, None] + 1e-9 * ((own_lead ** 2).sum(axis=1) + own_rest ** 2)[None]
    rows, numbers = np.nonzero(bound - slack <= known[:, None])
    distances = np.full(bound.shape, np.iinfo(np.int64).max)
    distances[rows, numbers] = ((vectors[rows] - centroids[numbers]) ** 2).sum(axis=1)
    chosen = distances.argmin(axis=1)
    return chosen, distances[np.arange(len(vectors)), chosen]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """The rows of an array column of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _list_column(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]), pa.array(matrix.ravel()))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), _CHUNK):
            yield batch.slice(at, _CHUNK)


def _summed(parts: DataFrame, key: str, width: int) -> list:
    """Counts and componentwise sums of the parts of all tasks, by key; there are few keys."""
    return parts.groupBy(key).agg(F.sum("count").alias("count"), F.array(*[F.sum(F.col("part")[i]) for i in range(width)]).alias("total")).collect()


def cluster_vectors(vectors: DataFrame, dim: int, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) after some rounds of k-means, all in whole numbers.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers. The first centroids are the vectors whose id
    has the smallest SHA-256 of ``seed:vec_id``. Each round takes every vector to the nearest centroid by squared
    distance, ties to the smaller number, and replaces a centroid by the floor of its vectors' mean; one without vectors
    stays. ``distance`` is squared; the inertias are its sums over the cluster and over all vectors.

    Vectors with another number of components than ``dim``, with nulls, or with components beyond 2**26 either way take
    no part. The inertias must fit into 64 bits. Each row counts, also where ids repeat; rows with a null id come last in the choice of first centroids.
    With fewer vectors than clusters each is a centroid. Other columns are not read.

    Only sums go to the driver: one row for each component or cluster.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    points = vectors.select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")).where(
        (F.size("vector") == dim) & ~F.exists("vector", lambda x: x.isNull() | ~x.between(-LARGEST, LARGEST)))
    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector"]
    centroids = np.array([r.vector for r in points.orderBy(*order).limit(clusters).collect()], np.int64).reshape(-1, dim)
    id_type = points.schema["vec_id"].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<bigint>")

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((dim + 1, dim)), 0
        for batch in _chunks(batches):
            own = _matrix(batch.column(0), np.float64)
            total[:dim] += own.T @ own
            total[dim] += own.sum(axis=0)
            count += len(own)
        yield pa.record_batch({"row": pa.array(np.arange(dim + 1)), "count": pa.array([count] * (dim + 1), pa.int64()), "part": _list_column(total)})

    found = sorted(_summed(points.select("vector").mapInArrow(products, "row long, count long, part array<double>"), "row", dim))
    total = np.array([r.total for r in found])
    rotation = Rotation(found[0]["count"], total[dim], total[:dim])

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _chunks(batches):
            lead, rest = rotation.of(_matrix(batch.column(1), np.float64))
            yield pa.record_batch({"vec_id": batch.column(0), "vector": batch.column(1), "lead": _list_column(lead), "rest": pa.array(rest)})

    rotated = stored(points.mapInArrow(rotate, f"vec_id {id_type}, vector array<bigint>, lead array<double>, rest double"))

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in _chunks(batches):
            own = _matrix(batch.column(1), np.int64)
            yield batch.column(0), own, *nearest(own, _matrix(batch.column(2), np.float64), batch.column(3).to_numpy(), centroids, rotation)

    def moved(centroids: np.ndarray) -> np.ndarray:
        """Centroids after one round."""
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
            for _, own, chosen, _ in assigned(batches, centroids):
                np.add.at(total, chosen, own)
                count += np.bincount(chosen, minlength=len(centroids))
            yield pa.record_batch({"cluster": pa.array(np.arange(len(centroids))), "count": pa.array(count), "part": _list_column(total)})

        out = centroids.copy()
        for row in _summed(rotated.mapInArrow(sums, "cluster long, count long, part array<bigint>"), "cluster", dim):
            if row["count"]:
                out[row.cluster] = [x // row["count"] for x in row.total]
        return out

    for _ in range(rounds):
        centroids = moved(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, chosen, distance in assigned(batches, centroids):
            yield pa.record_batch({"vec_id": ids, "cluster": pa.array(chosen, pa.int32()), "distance": pa.array(distance)})

    labelled = stored(rotated.mapInArrow(label, f"vec_id {id_type}, cluster int, distance long"))
    inertia = {r.cluster: r.inertia for r in labelled.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame([(c, own, sum(inertia.values()), centroids[c].tolist()) for c, own in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<bigint>")
    return labelled.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
