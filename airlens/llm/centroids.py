"""Group vectors around centroids, searched by a vantage-point tree, with exact integer distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.llm.vectors import is_finite, matrix, whole
from airlens.session import checkpoint_root, ship_package

#: Vectors that one search handles together.
TOGETHER = 4096


class VantageTree:
    """A vantage-point tree over centroids: each node holds one, and splits the rest into a near and a far half.

    A child knows the least and the greatest distance of its centroids from the parent's.  By the triangle inequality
    this bounds from below how close any of them can be to a searched vector.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.points = points.astype(np.int64)
        self.children: list[list[tuple[int, float, float]]] = [[] for _ in points]  # (node, least, greatest distance)
        self.root = self._grow(np.arange(len(points))) if len(points) else None

    def _grow(self, members: np.ndarray) -> int:
        """Nodes have the numbers of their centroids; the first member is the vantage point."""
        top, rest = int(members[0]), members[1:]
        away = np.sqrt(((self.points[rest] - self.points[top]) ** 2).sum(axis=1).astype(float))
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            if len(half):
                self.children[top].append((self._grow(rest[half]), float(away[half].min()), float(away[half].max())))
        return top

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid, the smallest number of equally near ones.

        Each vector follows its own best-first order: of the nodes open to it, it visits the one with the least bound,
        until that exceeds its best distance.  A bound equal to the best distance is still visited, since a tie may lie
        there.  The visits of many vectors run side by side.
        """
        count = len(vectors)
        bounds = np.full((count, len(self.points)), np.inf)
        bounds[:, self.root] = 0
        best = np.full(count, np.iinfo(np.int64).max)
        number = np.full(count, len(self.points))
        going = np.arange(count)
        while len(going):
            node = bounds[going].argmin(axis=1)
            least = bounds[going, node]
            # The slack covers rounding of the square roots; it can only cause more visits.
            open_ = least <= np.sqrt(best[going].astype(float)) * (1 + 1e-9) + 1e-9
            going, node, least = going[open_], node[open_], least[open_]
            away = ((vectors[going] - self.points[node]) ** 2).sum(axis=1)
            closer = (away < best[going]) | ((away == best[going]) & (node < number[going]))
            best[going[closer]], number[going[closer]] = away[closer], node[closer]
            bounds[going, node] = np.inf
            root = np.sqrt(away.astype(float))
            for at in np.unique(node):
                here = node == at
                for child, low, high in self.children[at]:
                    bounds[going[here], child] = np.maximum(least[here], np.maximum(low - root[here], root[here] - high))
            going = going[np.isfinite(bounds[going]).any(axis=1)]
        return number, best


def _searched(rows: DataFrame, centroids: np.ndarray, sums: bool) -> DataFrame:
    """Each row's nearest centroid, or what each task's rows add to the sums of every centroid's components."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    count, width = centroids.shape

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                vectors = matrix(part.column("vector"), width)
                yield part, vectors, *shared.value.nearest(vectors)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, number, away in found(batches):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(number, pa.int32()), pa.array(away)], ["vec_id", "cluster", "distance"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, totals = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for _, vectors, number, _ in found(batches):
            members += np.bincount(number, minlength=count)
            order = np.argsort(number, kind="stable")
            present, starts = np.unique(number[order], return_index=True)
            totals[present] += np.add.reduceat(vectors[order], starts, axis=0)
        used = np.repeat(np.flatnonzero(members), width)
        at = np.tile(np.arange(width), np.count_nonzero(members))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(at, pa.int32()), pa.array(members[used]), pa.array(totals[used, at])], ["cluster", "at", "members", "total"]
        )

    if sums:
        return rows.select("vector").mapInArrow(add, "cluster int, at int, members long, total long")
    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")


def cluster(vectors: DataFrame, count: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Group vectors (vec_id, embedding) around ``count`` centroids: vec_id, cluster, distance, cluster_inertia, inertia, centroid.

    Only vectors of exactly ``width`` finite components take part; each component x becomes floor(scale * x).  The
    centroids start as the vectors with the smallest SHA-256 of ``seed:vec_id``.  In each of the ``rounds``, every vector
    joins its nearest centroid (squared Euclidean distance, the smaller number if tied), and each centroid becomes the
    rounded-down mean of its vectors; one without vectors stays.  A last search gives the result.

    The tree of centroids is broadcast; its size depends on ``count`` and ``width`` alone.  Each task sends one row per
    centroid and component, so a cluster that holds most vectors is no heavier than others.  Everything is exact, so
    reruns and lost executors change nothing.  Repeated rows count as often as they come; with fewer vectors than
    ``count`` each is a centroid; vectors without id take part, and an empty table gives no rows.
    """
    checkpoint_root(vectors.sparkSession)
    fit = is_finite(F.col("embedding")) & (F.size("embedding") == width)
    rows = vectors.where(fit).select("vec_id", whole(F.col("embedding"), scale).alias("vector"))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = rows.orderBy(place, "vector").limit(count).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(len(first), width)
    if not first:
        return rows.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "vector AS centroid")
    for _ in range(rounds):
        added = _searched(rows, centroids, sums=True).groupBy("cluster", "at").agg(F.sum("members").alias("members"), F.sum("total").alias("total"))
        for row in added.collect():
            centroids[row.cluster, row.at] = row.total // row.members
    assigned = _searched(rows, centroids, sums=False).checkpoint()
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    known = [(number, inertia[number], total, centroids[number].tolist()) for number in inertia]
    schema = "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    return assigned.join(F.broadcast(vectors.sparkSession.createDataFrame(known, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )

