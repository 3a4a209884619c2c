"""Clusters of integer vectors around centroids, with distances looked up in tables.

A round tabulates, for each dimension, the squared difference of every value that occurs there to
every centroid.  A vector's distances are then the sums of one table row for each dimension.
All numbers are integers, so that the result doesn't depend on how Spark deals the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.storage import checkpoint_root

MOST_VALUE = 1 << 27
PART_ROWS = 4096


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector (row) to each centroid (row), as gathered table rows."""
    widest = int(max(vectors.max(initial=0), centroids.max()) - min(vectors.min(initial=0), centroids.min()))
    kind = np.int32 if widest**2 * vectors.shape[1] < 1 << 31 else np.int64
    total = np.zeros((len(vectors), len(centroids)), kind)
    for dimension in range(vectors.shape[1]):
        values, place = np.unique(vectors[:, dimension], return_inverse=True)
        table = (values.astype(kind)[:, None] - centroids[:, dimension].astype(kind)) ** 2
        total += table[place]
    return total


def _parts(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), PART_ROWS):
            part = batch.slice(at, PART_ROWS)
            values = np.frombuffer(b"".join(part.column("vector").to_pylist()), np.int32)
            yield part, values.reshape(-1, dimensions)


def _packed(batches: Iterator[pa.RecordBatch], dimensions: int, scale: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        whole = np.clip(np.floor(values * scale), -MOST_VALUE, MOST_VALUE).astype(np.int32).reshape(-1, dimensions)
        yield pa.record_batch([batch.column("vec_id"), pa.array([v.tobytes() for v in whole], pa.binary())], ["vec_id", "vector"])


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Number and component sums of a task's vectors by nearest centroid."""
    sums, sizes = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
    for _, vectors in _parts(batches, centroids.shape[1]):
        nearest = squared_distances(vectors, centroids).argmin(1)
        order = np.argsort(nearest, kind="stable")
        found, first = np.unique(nearest[order], return_index=True)
        sums[found] += np.add.reduceat(vectors[order].astype(np.int64), first)
        sizes += np.bincount(nearest, minlength=len(centroids))
    some = np.flatnonzero(sizes)
    columns = [pa.array(some, pa.int32()), pa.array(np.c_[sizes, sums][some].tolist(), pa.list_(pa.int64()))]
    yield pa.record_batch(columns, ["cluster", "sums"])


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part, vectors in _parts(batches, centroids.shape[1]):
        distances = squared_distances(vectors, centroids)
        columns = [part.column("vec_id"), pa.array(distances.argmin(1), pa.int32()), pa.array(distances.min(1), pa.int64())]
        yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, dimensions: int = 64, k: int = 40, rounds: int = 5, seed: int = 2, scale: float = 256
) -> DataFrame:
    """Nearest of ``k`` centroids for each of ``vectors`` (vec_id, embedding), after ``rounds`` of refinement.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed over
    the cluster and over all) and the centroid.  Components count as ``floor(scale * x)``, and as
    2**27 or its negative beyond those.  Vectors that aren't ``dimensions`` finite numbers are left out.  The
    first centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, fewer than
    ``k`` if there are fewer vectors; of equally near centroids the first is taken, and one that
    is nearest to no vector stays where it is.
    """
    checkpoint_root(vectors.sparkSession)
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    packed = (
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
        .where((F.size("embedding") == dimensions) & F.forall("embedding", finite))
        .mapInArrow(lambda batches: _packed(batches, dimensions, scale), "vec_id bigint, vector binary")
        .checkpoint()
    )
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.frombuffer(b"".join(r["vector"] for r in first), np.int32).reshape(-1, dimensions).astype(np.int64)
    for _ in range(rounds if first else 0):
        sums = packed.mapInArrow(lambda batches, c=centroids: _sums(batches, c), "cluster int, sums array<bigint>")
        added = sums.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("sum"))
        totals = np.zeros((len(centroids), dimensions + 1), np.int64)
        # One number for each component of each centroid.
        for r in added.collect():
            totals[r["cluster"], r["pos"]] = r["sum"]
        some = totals[:, 0] > 0
        centroids = centroids.copy()
        centroids[some] = totals[some, 1:] // totals[some, :1]
    if first:
        assigned = packed.mapInArrow(lambda batches: _assigned(batches, centroids), "vec_id bigint, cluster int, distance bigint").checkpoint()
    else:
        assigned = packed.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"))
    inertia = {r["cluster"]: r["sum"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    known = vectors.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), c) for i, c in enumerate(centroids.tolist())],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    # One row for each centroid.
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
