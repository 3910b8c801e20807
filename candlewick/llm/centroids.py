"""Centroid clustering of whole-number vectors with Orchard's search.

To find a vector's nearest centroid, the search walks the list of its best
centroid's neighbours, nearest first. A closer centroid's own list takes over
as soon as one is found, and the walk stops at a neighbour that lies beyond
twice the best distance: by the triangle inequality nothing later is closer.
Distances are exact 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import materialize, read_table

BLOCK_ROWS = 4096
#: Components beyond this count as this, so that squared distances of up to 64 components fit into 64 bits.
LARGEST = 2 ** 27


def whole_vectors(vectors: DataFrame, size: int, scale: int = 1024) -> DataFrame:
    """(vec_id, v): components times ``scale``, rounded down, of the vectors with exactly ``size`` finite components."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    sound = (F.size("embedding") == size) & ~F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    cut = lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    return vectors.filter(F.coalesce(sound, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(parts, cut).alias("v"))


class Orchard:
    """Nearest-centroid search for whole blocks of vectors."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        between = np.stack([((centroids - own) ** 2).sum(axis=1) for own in centroids])
        self.lists = np.argsort(between, axis=1, kind="stable")
        self.reach = np.take_along_axis(between, self.lists, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid and squared distance; ties go to the smaller number."""
        k, n = len(self.centroids), len(vectors)
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        active = np.arange(n)
        while len(active):
            # Squared, "beyond twice the distance" is beyond four times; divided, so that it cannot overflow.
            on = (self.reach[best[active], place[active]] + 3) // 4 <= distance[active]
            active = active[on]
            other = self.lists[best[active], place[active]]
            place[active] += 1
            fresh = ~visited[active, other]
            rows, other = active[fresh], other[fresh]
            visited[rows, other] = True
            there = ((vectors[rows] - self.centroids[other]) ** 2).sum(axis=1)
            closer = (there < distance[rows]) | ((there == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = other[closer], there[closer], 0
            active = active[place[active] < k]
        return best, distance


def _blocks(vectors: DataFrame) -> DataFrame:
    """Vectors in blocks (n, ids, v), so that the rounds pass few large values to Python."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids = pa.array([part.column("vec_id")], pa.list_(pa.int64()))
                yield pa.record_batch({"n": pa.array([part.num_rows], pa.int32()), "ids": ids, "v": [part.column("v").flatten().to_numpy().tobytes()]})

    return vectors.mapInArrow(pack, "n int, ids array<long>, v binary")


def _assigned(batches: Iterable[pa.RecordBatch], search: Orchard) -> Iterator[tuple]:
    """Each block's ids, vectors, clusters and distances."""
    for batch in batches:
        for n, ids, v in zip(*(batch.column(name) for name in ("n", "ids", "v"))):
            vectors = np.frombuffer(v.as_py(), np.int32).reshape(n.as_py(), -1).astype(np.int64)
            yield (ids.values, vectors, *search.nearest(vectors))


def _totals(blocks: DataFrame, centroids: np.ndarray) -> tuple[list[int], list[int], list[list[int]]]:
    """Per cluster: number of vectors, summed distance and summed components.

    Tasks add up their own vectors first, so Spark and the driver see one row
    per task and cluster, and one per cluster in the end.
    """
    k, width = centroids.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, sums = Orchard(centroids), [[0] * (width + 2) for _ in range(k)]
        for _, vectors, cluster, distance in _assigned(batches, search):
            for c in np.unique(cluster).tolist():
                own = cluster == c
                far = distance[own]  # summed in halves, which cannot overflow
                whole = (int((far >> 32).sum()) << 32) + int((far & 0xFFFFFFFF).sum())
                sums[c] = [a + b for a, b in zip(sums[c], [int(own.sum()), whole, *vectors[own].sum(axis=0).tolist()])]
        rows = [(c, d, str(x)) for c, row in enumerate(sums) if row[0] for d, x in enumerate(row)]
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else ((), (), ()), (pa.int32(), pa.int32(), pa.string()))],
                              ["cluster", "item", "total"])

    whole = [[0] * (width + 2) for _ in range(k)]
    for row in blocks.mapInArrow(add, "cluster int, item int, total string").groupBy("cluster", "item").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        whole[row["cluster"]][row["item"]] = int(row["total"])
    return [r[0] for r in whole], [r[1] for r in whole], [r[2:] for r in whole]


def cluster(vectors: DataFrame, starts: DataFrame, rounds: int = 10) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of every vector.

    Both tables hold whole-number vectors (vec_id, v) of one length, as
    :func:`whole_vectors` gives them. ``starts`` are the first centroids, few
    enough for the driver, numbered in their order. A round assigns each
    vector to its nearest centroid (squared Euclidean distance, ties to the
    smaller number), then moves every centroid with vectors to their mean,
    rounded down. Rows that repeat an id count once each. Without vectors or
    starts the result is empty. A sum of distances beyond 64 bits is null.
    """
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    centroids = np.array([row["v"] for row in starts.collect()], np.int64)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema)
    blocks = materialize(_blocks(vectors), "vector-blocks")
    for _ in range(rounds):
        n, _, sums = _totals(blocks, centroids)
        moved = np.array([[x // n[c] for x in sums[c]] if n[c] else centroids[c] for c in range(len(n))], np.int64)
        settled = (moved == centroids).all()
        centroids = moved
        if settled:  # further rounds would change nothing
            break
    inertia = _totals(blocks, centroids)[1]
    held = lambda x: x if x < 2 ** 63 else None

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pa.array([held(x) for x in inertia], pa.int64())
        for ids, _, best, distance in _assigned(batches, Orchard(centroids)):
            yield pa.record_batch({
                "vec_id": ids, "cluster": best.astype(np.int32), "distance": distance, "cluster_inertia": own.take(pa.array(best)),
                "inertia": pa.array([held(sum(inertia))] * len(ids), pa.int64()),
                "centroid": pa.array(centroids.tolist(), pa.list_(pa.int64())).take(pa.array(best))})

    return blocks.mapInArrow(assign, schema)


def seeded_starts(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    """The k vectors whose ids hash lowest with this seed, in that order; vectors without an id come last."""
    return vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "v").limit(k)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings of 64 components in eight clusters, with a checksum of each centroid."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), 64)
    found = cluster(vectors, seeded_starts(vectors, 8, 3))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
