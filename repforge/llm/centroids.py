"""k-means clustering of vectors in whole numbers, so that every run gives the same clusters.

Which of two centroids is nearer to a vector shows on which side of the plane
halfway between them it lies.  The planes of all pairs are computed once for
each set of centroids.  A vector then meets the centroids in turn, and each of
the k - 1 sign tests eliminates one; on the plane, the smaller number stays.
Only the distance to the last centroid left is computed.

Vectors never move: every task assigns its own and returns one sum for each
cluster, so a crowded cluster costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repforge.llm.storage import stage

SCALE = 1024
#: Numbers below 2^26 keep every squared distance between vectors of 64 of them within 64 bits.
LARGEST = 1 << 26


class Tournament:
    """Finds the nearest of some centroids for many vectors at once, all in whole numbers."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of each vector; of equally near ones the smallest."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            along = np.einsum("ij,ij->i", vectors, self.normals[winner, rival])
            winner[along > self.thresholds[winner, rival]] = rival
        return winner

    def distances(self, vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to the centroid of its cluster."""
        return ((vectors - self.centroids[clusters]) ** 2).sum(axis=1)


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def whole_vectors(table: DataFrame, size: int, scale: int = SCALE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector``: vectors of ``size`` finite numbers, each number x as the integer floor(scale * x).

    Other vectors are left out: null ones, those of another length, and those
    with null or non-finite numbers, or with numbers of ``LARGEST`` or more
    after scaling, whose distances would not fit into a long.
    """
    vector = F.col(f"`{vector_col}`")
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    kept = table.where((F.size(vector) == size) & fits)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return kept.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors, or all if there are fewer, whose ids with the seed have the smallest SHA-256."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    return np.array([r["vector"] for r in rows], np.int64)


def cluster_sums(vectors: DataFrame, tournament: Tournament) -> dict[int, tuple[int, np.ndarray, int]]:
    """For each cluster with vectors: their number, their sum, and the sum of their squared distances."""
    k, size = tournament.centroids.shape

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums, inertia = np.zeros(k, np.int64), np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            rows = _matrix(batch, size)
            clusters = tournament.nearest(rows)
            distances = tournament.distances(rows, clusters)
            for c in np.unique(clusters):
                own = clusters == c
                counts[c] += own.sum()
                sums[c] += rows[own].sum(axis=0)
                inertia[c] += distances[own].sum()
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(k, dtype=np.int32), "n": counts, "sums": list(sums), "inertia": inertia})

    found = vectors.select("vector").mapInArrow(of_task, "cluster int, n long, sums array<long>, inertia long").where("n > 0")
    total = F.array(*[F.sum(F.col("sums")[i]) for i in range(size)])
    rows = found.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("sums"), F.sum("inertia").alias("inertia")).collect()
    return {r["cluster"]: (r["n"], np.array(r["sums"], np.int64), r["inertia"]) for r in rows}


def _digest(centroid: Column) -> Column:
    return F.sha2(F.array_join(centroid.cast("array<string>"), ","), 256)


def cluster(table: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, seed: int = 3, scale: int = SCALE,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster of every vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid, centroid_sha256``.

    Vectors become whole numbers first; see ``whole_vectors`` for those left
    out.  A round assigns every vector to its nearest centroid and moves each
    centroid to the mean of its vectors, rounded down; one without vectors
    stays.  After the last round vectors are assigned once more.  Distances
    are squared; ``cluster_inertia`` and ``inertia`` add them up for a cluster
    and for all.  Repeated rows count as often as they come, a null id is
    returned as it is, and an empty table gives no rows.

    Only the centroids and their sums, ``k`` times ``size`` numbers, reach the
    driver.
    """
    vectors = stage(whole_vectors(table, size, scale, id_col, vector_col), "whole_vectors")
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        centroids = np.zeros((1, size), np.int64)
    for _ in range(rounds):
        moved = centroids.copy()
        for c, (n, sums, _) in cluster_sums(vectors, Tournament(centroids)).items():
            moved[c] = sums // n
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved
    tournament = Tournament(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch, size)
            clusters = tournament.nearest(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(clusters.astype(np.int32)), pa.array(tournament.distances(rows, clusters))],
                ["vec_id", "cluster", "distance"])

    sums = cluster_sums(vectors, tournament)
    inertia = [sums[c][2] if c in sums else 0 for c in range(len(centroids))]
    about = table.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia), centroids[c].tolist()) for c in range(len(centroids))],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>").withColumn("centroid_sha256", _digest(F.col("centroid")))
    assigned = vectors.mapInArrow(assign, "vec_id long, cluster int, distance long")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", *about.columns[1:])
