"""Clustering integer vectors around centroids, with an exact nearest-centroid search.

Centroids are sorted by the mean of their components. A vector scans outward from
its own mean and skips centroids whose mean, or mean and deviation together, prove
them farther than the best one so far (equal-average equal-variance search). What
is left is compared by exact integer distances. Only centroids and sums per
centroid leave the tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelab.session import materialize

SCALE = 64
PORTION_ROWS = 1 << 14
#: Scaled components beyond this lie on it; squared distances then fit 64 bits up to 512 components.
LARGEST = 1 << 25


def scaled_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and integer rows of the vectors that have ``size`` finite components."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    whole = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size)
    values = column.take(pa.array(whole)).flatten().cast(pa.float64())
    values = values.to_numpy(zero_copy_only=False).reshape(len(whole), size)
    finite = np.isfinite(values).all(axis=1)
    scaled = np.clip(np.floor(SCALE * np.where(finite[:, None], values, 0)), -LARGEST, LARGEST)
    return whole[finite], scaled[finite].astype(np.int64)


def _spread(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the components of each row, and the length of its deviation from the mean times the root of their number."""
    total = rows.sum(axis=1)
    squares = (rows.astype(np.float64) ** 2).sum(axis=1)
    return total, np.sqrt(np.maximum(0, rows.shape[1] * squares - total.astype(np.float64) ** 2))


class CentroidIndex:
    """Finds the nearest of a few centroids; of equally near ones the first."""

    def __init__(self, centroids: np.ndarray):
        total, _ = _spread(centroids)
        self.number = np.argsort(total, kind="stable")
        self.rows = centroids[self.number]
        self.total, self.deviation = _spread(self.rows)
        self.compared = 0

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of the nearest centroid of each row."""
        size, k = rows.shape[1], len(self.rows)
        total, deviation = _spread(rows)
        # Squares of large values are rounded; this much is allowed for that.
        slack = 1 + 1e-6 * (deviation + np.abs(total) + self.deviation.max() + np.abs(self.total).max())
        above = np.searchsorted(self.total, total)
        below = above - 1
        best = np.full(len(rows), np.iinfo(np.int64).max)
        number = np.full(len(rows), k)
        left = np.arange(len(rows))
        while len(left):
            up, down = above[left], below[left]
            far_up = np.where(up < k, self.total[np.minimum(up, k - 1)] - total[left], np.inf)
            far_down = np.where(down >= 0, total[left] - self.total[np.maximum(down, 0)], np.inf)
            rising = far_up <= far_down
            gap = np.where(rising, far_up, far_down)
            limit = np.sqrt(size * best[left].astype(np.float64)) + slack[left]
            near = gap <= limit  # centroids farther out have means that differ even more
            left, rising, gap, limit = left[near], rising[near], gap[near], limit[near]
            at = np.where(rising, above[left], below[left])
            above[left] += rising
            below[left] -= ~rising
            close = np.hypot(gap, deviation[left] - self.deviation[at]) <= limit
            row, at = left[close], at[close]
            self.compared += len(row)
            distance = ((rows[row] - self.rows[at]) ** 2).sum(axis=1)
            better = (distance < best[row]) | ((distance == best[row]) & (self.number[at] < number[row]))
            best[row[better]] = distance[better]
            number[row[better]] = self.number[at[better]]
            left = left[(above[left] < k) | (below[left] >= 0)]
        return number, best


def _portions(batches, size: int):
    for batch in batches:
        for at in range(0, batch.num_rows, PORTION_ROWS):
            part = batch.slice(at, PORTION_ROWS)
            whole, rows = scaled_vectors(part.column("embedding"), size)
            if len(whole):
                yield part.column("vec_id").take(pa.array(whole)), rows


def _first_vectors(vectors: DataFrame, size: int, clusters: int, seed: int) -> np.ndarray:
    def read(batches):
        for ids, rows in _portions(batches, size):
            ends = pa.array(np.arange(0, rows.size + 1, size, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(ends, rows.ravel())], names=["vec_id", "row"])

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.mapInArrow(read, "vec_id long, row array<long>").withColumn("draw", draw).orderBy("draw", "row").limit(clusters)
    return np.array([r.row for r in first.collect()], dtype=np.int64).reshape(-1, size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid replaced by the floor of the mean of its vectors; one without vectors stays."""
    k, size = centroids.shape
    index = CentroidIndex(centroids)

    def add(batches):
        counts, sums = np.zeros(k, dtype=np.int64), np.zeros((k, size), dtype=np.int64)
        for _, rows in _portions(batches, size):
            number, _ = index.nearest(rows)
            counts += np.bincount(number, minlength=k)
            order = np.argsort(number, kind="stable")
            present, first = np.unique(number[order], return_index=True)
            sums[present] += np.add.reduceat(rows[order], first)
        names = ["cluster", "position", "total", "n"]
        cluster, position = np.divmod(np.arange(k * size), size)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (cluster, position, sums.ravel(), np.repeat(counts, size)))], names=names)

    summed = vectors.mapInArrow(add, "cluster long, position long, total long, n long").groupBy("cluster", "position")
    new = centroids.copy()
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "n")]
    for r in summed.agg(*exact).where("n > 0").collect():
        new[r.cluster, r.position] = int(r.total) // int(r.n)
    return new


def _long(n: int) -> int | None:
    return n if n < 1 << 63 else None


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, size: int = 64) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids after ``rounds`` rounds of moving them.

    Takes ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored. Vectors count if they have exactly ``size`` components, none null or
    non-finite; each component x becomes floor(64 x), and those beyond 2**25 count
    as 2**25. The first centroids are the vectors whose ids have the smallest
    hashes under ``seed``; fewer vectors make fewer clusters. Returns one row per
    vector: ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all; null beyond
    64 bits) and ``centroid_sha256`` (of the centroid's components, joined by
    commas). Of equally near centroids the smaller number wins. Repeated rows
    count as often as they come. An empty table gives an empty result.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    centroids = _first_vectors(vectors, size, clusters, seed)
    schema = "vec_id long, cluster int, distance long"
    spark = vectors.sparkSession
    if not len(centroids):
        ends = "cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], f"{schema}, {ends}")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    index = CentroidIndex(centroids)

    def assign(batches):
        for ids, rows in _portions(batches, size):
            number, distance = index.nearest(rows)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(number.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    assigned = materialize(vectors.mapInArrow(assign, schema), "clusters")
    summed = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum"))
    sums = {r.cluster: int(r["sum"]) for r in summed.collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, _long(s), _long(sum(sums.values())), digests[c]) for c, s in sums.items()]
    ends = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(ends), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
