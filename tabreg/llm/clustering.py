"""K-means clusters of integer vectors, by a coarse-to-fine search in Walsh-Hadamard coefficients.

The Walsh-Hadamard transform keeps distances up to the factor of the vector length, and
of whole numbers it gives whole numbers, so nothing is rounded anywhere.  Its coefficients
are ordered from coarse to fine (by their number of sign changes).  For each vector, squared
differences to all centroids are summed over the coarse coefficients first.  The distance to the
most promising centroid is finished at once; it is a bound that drops every centroid whose
unfinished sum is already larger.  The rest are finished over all coefficients.

Vectors are transformed once and stored.  Each round is one pass over them that sends the
sums of each task through a shuffle; only the centroids reach Spark's driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.session import new_work_dir, write_table

#: The first coefficients compared with all centroids; then each step doubles what was compared.
COARSE = 8
#: Differences held in memory at a time.
CELLS = 1 << 21
#: Beyond this size, squared differences may not fit in 64 bits, and Python's whole numbers take over.
LARGEST = 1 << 24


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Exact coefficients of each row of whole numbers, coarse to fine; the length is a power of two."""
    size = rows.shape[1]
    signs, half = np.ones((1, 1), np.int64), 1
    while half < size:
        left, right = np.moveaxis(rows.reshape(len(rows), size // half // 2, 2, half), 2, 0)
        rows = np.stack([left + right, left - right], 2).reshape(len(rows), size)
        signs = np.block([[signs, signs], [signs, -signs]])
        half *= 2
    return rows[:, np.argsort((np.diff(signs) != 0).sum(1))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller on ties) and squared distance, all in coefficients."""
    size, k = vectors.shape[1], len(centroids)

    def added(row, centroid, start, end):
        return ((vectors[row, start:end] - centroids[centroid, start:end]) ** 2).sum(1)

    row, centroid = np.divmod(np.arange(len(vectors) * k), k)
    sums, done = added(row, centroid, 0, COARSE), min(COARSE, size)
    every = np.arange(len(vectors))
    leader = sums.reshape(-1, k).argmin(1)
    bound = sums.reshape(-1, k)[every, leader] + added(every, leader, done, size)
    while done < size:
        near = sums <= bound[row]
        row, centroid, sums = row[near], centroid[near], sums[near]
        sums, done = sums + added(row, centroid, done, 2 * done), 2 * done
    finished = np.repeat(bound[:, None] + 1, k, 1)
    finished[row, centroid] = sums
    best = finished.argmin(1)
    return best, finished[every, best] // size


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Ids, coefficients, nearest centroids and distances, a bounded number of vectors at a time."""
    step = max(1, CELLS // max(1, centroids.size))
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            vectors = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
            if np.abs(vectors).max() >= LARGEST * vectors.shape[1]:
                vectors = vectors.astype(object)
            yield part.column(0), vectors, *nearest(vectors, centroids)


def _moved(stored: DataFrame, coefficients: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of each cluster's mean; those of empty clusters stay."""
    size = centroids.shape[1]

    def sums(batches):
        totals = np.zeros((len(centroids), size + 1), object)
        for _, vectors, cluster, _ in _assigned(batches, coefficients):
            for c in np.unique(cluster):
                own = vectors[cluster == c]
                totals[c] += np.append(own.sum(0), len(own)).astype(object)
        cluster, place = np.divmod(np.arange(totals.size), size + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(totals.ravel().tolist(), pa.int64())], ["cluster", "place", "total"])

    totals = np.zeros((len(centroids), size + 1), object)
    per_task = stored.mapInArrow(sums, "cluster long, place long, total long")
    for cluster, place, total in per_task.groupBy("cluster", "place").agg(F.sum("total")).collect():
        totals[cluster, place] = total
    moved = centroids.copy()
    held = totals[:, size] > 0
    # Coefficients of a sum are the sums of coefficients.
    moved[held] = _restored(totals[held, :size]) // totals[held, size:]
    return moved


def _restored(coefficients: np.ndarray) -> np.ndarray:
    """The rows that ``walsh_hadamard`` gave these coefficients for."""
    size = coefficients.shape[1]
    basis = walsh_hadamard(np.eye(size, dtype=np.int64)).astype(object)
    return coefficients @ basis.T // size


def whole_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))


def cluster_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, size: int = 64, clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """One row per usable vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Usable vectors have exactly ``size`` components (a power of two), none null, NaN or infinite;
    others are left out, and a table without any gives no rows.  The first centroids are the vectors
    whose ids have the smallest SHA-256 of ``seed:id`` (a null id counts as empty text; rows with one
    id are ordered by their components); fewer vectors than ``clusters`` give as many clusters.
    Distances are squared and exact; one that exceeds 64 bits stops the job.  Repeated rows all count.
    Other columns are ignored.
    """
    x = F.col(f"`{vector_col}`")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = vectors.where((F.size(x) == size) & finite).select(F.col(f"`{id_col}`").alias("vec_id"), whole_vector(x, scale).alias("vector"))

    def transformed(batches):
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, size)
            coefficients = pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, size), pa.int32()), pa.array(walsh_hadamard(rows).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), coefficients], ["vec_id", "coefficients"])

    folder = new_work_dir(vectors.sparkSession, "clusters")
    id_type = whole.schema["vec_id"].dataType.simpleString()
    stored = write_table(whole.mapInArrow(transformed, f"vec_id {id_type}, coefficients array<long>"), f"{folder}/coefficients")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = whole.orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), size).astype(object)

    def compared() -> np.ndarray:
        """Coefficients of the centroids, as 64-bit numbers where their squares fit."""
        found = walsh_hadamard(centroids)
        return found.astype(np.int64) if not centroids.size or np.abs(centroids).max() < LARGEST else found

    for _ in range(rounds if first else 0):
        centroids = _moved(stored, compared(), centroids)
    final = compared()

    def assigned(batches):
        for ids, _, cluster, distance in _assigned(batches, final):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance.tolist(), pa.int64())], ["vec_id", "cluster", "distance"])

    found = write_table(stored.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance long"), f"{folder}/assigned")
    inertia = {r["cluster"]: r["n"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    described = [
        (c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for c, centroid in enumerate(centroids.tolist())
    ]
    # One row per cluster.
    about = vectors.sparkSession.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
