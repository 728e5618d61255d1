"""Exact k-means of vectors by dictionaries of subvectors.

Vectors are turned into whole numbers, so that every step is exact and gives the
same clusters on any cluster of machines. Each batch of vectors is stored once in
a dictionary form that loses nothing: the dimensions are cut into blocks, and each
block keeps its distinct subvectors and, for every vector, the number of its
subvector. A round then works out the distance of each distinct subvector to each
centroid once, and a vector's distance is the sum over its blocks. The sums of a
cluster's vectors come from counts of subvectors in the same way.

A batch's dictionaries stay with the batch: nothing shared grows with the data
but the table of encoded batches. Only centroids, and sums for them, pass through
the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.tables import table
from gridmill.runtime import new_run_folder, write_and_reload

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
SEED = 2
# Dimensions of a block.
BLOCK = 2
# Whole numbers up to this size leave room for exact distances in 64 bits.
LARGEST = 1 << 27

RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, vector) of the rows with ``dimensions`` finite components, each x as floor(scale * x)."""
    x = F.col(vector_column).cast("array<double>")
    usable = (F.size(x) == dimensions) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.when(
        F.abs(v * scale) < LARGEST, F.floor(v * scale).cast("long")
    ).otherwise(F.raise_error(F.lit("a vector component is too large for exact distances")).cast("long")))
    return vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col(id_column).cast("long").alias("vec_id"), scaled.alias("vector"))


class Blocks:
    """A batch of vectors as dictionaries: for each block its distinct subvectors and every vector's code."""

    def __init__(self, entries: list[np.ndarray], codes: np.ndarray):
        self.entries, self.codes = entries, codes

    @classmethod
    def of(cls, vectors: np.ndarray, width: int = BLOCK) -> Blocks:
        entries, codes = [], []
        for low in range(0, vectors.shape[1], width):
            distinct, code = np.unique(vectors[:, low : low + width], axis=0, return_inverse=True)
            entries.append(distinct)
            codes.append(code.ravel())
        return cls(entries, np.array(codes, np.int32))

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of every vector (the smallest of equals) and its squared distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        low = 0
        for distinct, code in zip(self.entries, self.codes):
            high = low + distinct.shape[1]
            partial = np.zeros((len(distinct), len(centroids)), np.int64)
            for x, c in zip(distinct.T, centroids[:, low:high].T):
                partial += (x[:, None] - c[None, :]) ** 2
            total += partial[code]
            low = high
        cluster = total.argmin(axis=1)
        return cluster, total[np.arange(len(cluster)), cluster]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Sum of the vectors of each cluster, by dimension."""
        columns = []
        for distinct, code in zip(self.entries, self.codes):
            used, times = np.unique(code.astype(np.int64) * clusters + cluster, return_counts=True)
            added = distinct[used // clusters] * times[:, None]
            sums = np.zeros((clusters, distinct.shape[1]), np.int64)
            np.add.at(sums, used % clusters, added)
            columns.append(sums)
        return np.concatenate(columns, axis=1)

    def row(self) -> list:
        """The batch as plain lists: entries laid end to end, their number in each block, and the codes."""
        return [np.concatenate([e.ravel() for e in self.entries]), [len(e) for e in self.entries], self.codes.ravel()]

    @classmethod
    def from_row(cls, entries: np.ndarray, sizes: np.ndarray, codes: np.ndarray, dimensions: int, width: int = BLOCK) -> Blocks:
        widths = [min(width, dimensions - low) for low in range(0, dimensions, width)]
        cuts = np.cumsum([s * w for s, w in zip(sizes.tolist(), widths)])[:-1]
        return cls([e.reshape(-1, w) for e, w in zip(np.split(entries, cuts), widths)], codes.reshape(len(sizes), -1))


def encoded(vectors: DataFrame) -> DataFrame:
    """One row for each batch of vectors: their ids and dictionaries."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
                entries, sizes, codes = Blocks.of(flat.reshape(batch.num_rows, -1)).row()
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([entries], pa.list_(pa.int64())),
                    pa.array([sizes], pa.list_(pa.int32())), pa.array([codes], pa.list_(pa.int32()))], ["ids", "entries", "sizes", "codes"])

    return vectors.mapInArrow(of_batches, "ids array<long>, entries array<long>, sizes array<int>, codes array<int>")


def _batches(tables: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, Blocks]]:
    for part in tables:
        for i in range(part.num_rows):
            ids, *lists = (part.column(n)[i].values for n in ("ids", "entries", "sizes", "codes"))
            yield ids, Blocks.from_row(*(x.to_numpy(zero_copy_only=False) for x in lists), dimensions)


def moved(batches: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the floor of its vectors' mean; one without vectors stays."""

    def sums(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, blocks in _batches(tables, centroids.shape[1]):
            cluster, _ = blocks.nearest(centroids)
            total += blocks.sums(cluster, len(centroids))
            count += np.bincount(cluster, minlength=len(centroids))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([
            pa.array(used, pa.int32()), pa.array(count[used], pa.int64()), pa.array(list(total[used]), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = batches.mapInArrow(sums, "cluster int, n long, total array<long>")
    # As many rows as there are centroids.
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[d]).alias(f"d{d}") for d in range(centroids.shape[1])]).collect()
    result = centroids.copy()
    for cluster, n, *total in rows:
        result[cluster] = [t // n for t in total]
    return result


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", dimensions: int = DIMENSIONS,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """The cluster of every vector: (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256).

    Components count as floor(scale * x). The first centroids are the vectors
    whose ids, after ``seed`` and a colon, have the smallest SHA-256. After
    ``rounds`` rounds every vector gets its nearest centroid, by squared distance;
    of equally near ones the one with the smallest number. ``cluster_inertia`` and
    ``inertia`` add up the distances in the cluster and in all of them;
    ``centroid_sha256`` is the hash of the centroid's components joined by commas.

    Left out are rows whose vector is null, has another number of components, or a
    component that is null, NaN or infinite. A component from 2**27 / scale on
    fails the job, since distances would not be exact. Repeated rows count each;
    a row with a null id is clustered but never a first centroid. With fewer
    vectors than ``clusters`` there are as many centroids as vectors; an empty
    table gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "cluster_vectors")
    whole = whole_vectors(vectors, id_column, vector_column, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.filter("vec_id is not null").orderBy(order, "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    batches = write_and_reload(encoded(whole), f"{folder}/encoded")
    centroids = np.array([row.vector for row in first], np.int64)
    for _ in range(rounds):
        centroids = moved(batches, centroids)

    def assigned(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _batches(tables, dimensions):
            cluster, distance = blocks.nearest(centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    final = write_and_reload(batches.mapInArrow(assigned, "vec_id long, cluster int, distance long"), f"{folder}/assigned")
    inertia = {row.cluster: row.inertia for row in final.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c in inertia]
    # One row for each centroid.
    about = F.broadcast(spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return final.join(about, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embeddings_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the whole ``embeddings`` table."""
    return cluster_vectors(table(spark, folder, "embeddings"))
