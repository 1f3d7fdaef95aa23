"""Find hard negatives: rows of other labels that score nearly as high as an anchor's positives.

A score is the inner product of two whole-number vectors.  Every vector is stored with the mean and the deviation of its
segments, at several lengths.  The products of the means, plus or minus the products of the deviations, bound the score
of a pair, so most work is done on pairs that no coarser summary rules out.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlens.llm.vectors import is_finite, matrix, whole
from airlens.operators.ordering import top_k, with_position
from airlens.session import checkpoint_root, ship_package

#: Numbers of segments, from coarse to fine.
LEVELS = (1, 4, 16)
#: Anchors that one pass over the rows serves; their vectors are broadcast.
BLOCK = 4096
#: Anchors and rows that are compared at once.
SIDE, TILE = 1024, 2048
NEVER = np.iinfo(np.int64).max


def summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of the segments of every level, one level after the other.

    Both are multiplied by the root of the segment's length, which makes their products those of whole segments.
    """
    means, deviations = [], []
    for parts in LEVELS:
        cut = vectors.reshape(len(vectors), parts, -1).astype(float)
        means.append(cut.mean(axis=2) * np.sqrt(cut.shape[2]))
        deviations.append(cut.std(axis=2) * np.sqrt(cut.shape[2]))
    return np.concatenate(means, axis=1), np.concatenate(deviations, axis=1)


@dataclasses.dataclass
class Rows:
    """Vectors with their ids, labels and summaries."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch, width: int) -> Rows:
        columns = [table.column(name) for name in ("vec_id", "label", "vector", "means", "deviations")]
        ids, labels, vectors, means, deviations = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns)
        flat = (x.flatten().to_numpy().reshape(len(table), sum(LEVELS)) for x in (means, deviations))
        return cls(ids.to_numpy(), labels.to_numpy(), matrix(vectors, width), *flat)

    def __getitem__(self, at) -> Rows:
        return Rows(*(getattr(self, field.name)[at] for field in dataclasses.fields(self)))


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``, as floating-point numbers where these are exact."""
    largest = max(1, np.abs(a).max(initial=0)) * max(1, np.abs(b).max(initial=0)) * a.shape[1]
    return a.astype(float) @ b.astype(float).T if largest < 1 << 53 else a @ b.T


class Search:
    """For each anchor and score range, the first rows of the anchor's own label, or of others.

    Higher scores come first, then smaller ids.  ``low`` and ``high`` hold a range for each anchor and slot.
    """

    def __init__(self, anchors: Rows, low: np.ndarray, high: np.ndarray, first: int, same_label: bool) -> None:
        self.anchors, self.low, self.high, self.first, self.same_label = anchors, low, high, first, same_label
        self.scores = np.full((*low.shape, first), -NEVER)
        self.ids = np.full((*low.shape, first), NEVER)

    def _open(self, some: slice, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Anchors and rows with a pair that the summaries don't rule out."""
        own, other = np.arange(some.start, min(some.stop, len(self.anchors.ids))), np.arange(len(rows.ids))
        low, high = np.maximum(self.low, self.scores[:, :, -1]).min(axis=1), self.high.max(axis=1)
        start = 0
        for parts in LEVELS:
            level = slice(start, start := start + parts)
            middle = self.anchors.means[own, level] @ rows.means[other, level].T
            spread = (self.anchors.deviations[own, level] @ rows.deviations[other, level].T) * (1 + 1e-9) + np.abs(middle) * 1e-9 + 1e-3
            possible = (middle + spread >= low[own, None]) & (middle - spread <= high[own, None])
            own, other = own[possible.any(axis=1)], other[possible.any(axis=0)]
        return own, other

    def add(self, rows: Rows) -> None:
        rows = rows[np.argsort(rows.ids, kind="stable")]
        for start in range(0, len(self.anchors.ids), SIDE):
            own, other = self._open(slice(start, start + SIDE), rows)
            if not len(own) or not len(other):
                continue
            exact = scores(self.anchors.vectors[own], rows.vectors[other])
            fits = (self.anchors.labels[own, None] == rows.labels[other]) == self.same_label
            fits &= self.anchors.ids[own, None] != rows.ids[other]
            for slot in range(self.low.shape[1]):
                least = np.maximum(self.low[own, slot], self.scores[own, slot, -1])
                inside = fits & (exact >= least[:, None]) & (exact <= self.high[own, slot][:, None])
                some = np.flatnonzero(inside.any(axis=1))
                if len(some):
                    self._merge(own[some], slot, np.where(inside[some], exact[some], -np.inf), rows.ids[other])

    def _merge(self, own: np.ndarray, slot: int, found: np.ndarray, ids: np.ndarray) -> None:
        """Take the highest of the found scores, one after the other; the rows are in the order of their ids."""
        every = np.arange(len(own))
        for _ in range(self.first):
            at = found.argmax(axis=1)
            score = found[every, at]
            there = np.isfinite(score)
            new = np.where(there, score, 0).astype(np.int64)
            all_scores = np.column_stack([self.scores[own, slot], np.where(there, new, -NEVER)])
            all_ids = np.column_stack([self.ids[own, slot], np.where(there, ids[at], NEVER)])
            order = np.lexsort((all_ids, -all_scores), axis=1)[:, : self.first]
            self.scores[own, slot] = np.take_along_axis(all_scores, order, axis=1)
            self.ids[own, slot] = np.take_along_axis(all_ids, order, axis=1)
            found[every, at] = -np.inf

    def found(self) -> pa.RecordBatch:
        anchor, slot, place = np.nonzero(self.scores > -NEVER)
        columns = [self.anchors.ids[anchor], slot.astype(np.int32), self.ids[anchor, slot, place], self.scores[anchor, slot, place]]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["anchor_id", "slot", "found_id", "score"])


def _stored(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """The usable rows with whole-number vectors and their summaries, written once for all passes; and their width."""
    spark = vectors.sparkSession
    fit = is_finite(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.where(fit).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole(F.col("embedding"), scale).alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // LEVELS[-1]) * LEVELS[-1]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = (pa.array(list(x), pa.list_(pa.float64())) for x in summaries(matrix(batch.column("vector"), width)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *both], [*batch.schema.names, "means", "deviations"])

    folder = f"{checkpoint_root(spark)}/segments-{uuid.uuid4().hex}"
    rows.mapInArrow(summarise, "vec_id long, label long, vector array<long>, means array<double>, deviations array<double>").write.parquet(folder)
    return spark.read.parquet(folder), width


def _first(rows: DataFrame, width: int, anchors: Rows, low: np.ndarray, high: np.ndarray, first: int, same_label: bool) -> DataFrame:
    """The first rows of every anchor and slot over all rows: anchor_id, slot, found_id, score, place."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(*shared.value, first, same_label)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                found.add(Rows.of(batch.slice(start, TILE), width))
        yield found.found()

    found = rows.mapInArrow(search, "anchor_id long, slot int, found_id long, score long")
    return top_k(found, ["anchor_id", "slot"], [F.desc("score"), F.asc("found_id")], first, "place")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Mine hard negatives from rows of vec_id, label and embedding, whose components x count as floor(scale * x).

    An anchor's positives are its ``positives`` best other rows of the same label.  For each, the best ``negatives`` rows
    of other labels follow whose score lies between the two percentages of the positive's.  Higher scores come first,
    ties by smaller vec_id.  Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Anchors are taken in blocks of bounded size, each of which is broadcast and compared with all rows: once for the
    positives, once for the negatives.  A task sends on no more than its first rows for each anchor.  Each block's result
    is stored, so a lost executor costs part of one pass.

    Rows without id, label or vector, or with a null or non-finite component, take no part.  Components that a shorter
    vector lacks count as zero.  A repeated row is found as often as it comes, but never for its own id; of anchors with
    one id, that with the smallest label and vector counts.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows, width = _stored(vectors, scale)
    own = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "means", "deviations")).alias("row")).select("vec_id", "row.*")
    anchors = with_position(own, ["vec_id"]).checkpoint()
    folder = f"{checkpoint_root(spark)}/negatives-{uuid.uuid4().hex}"
    spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long").write.parquet(folder)
    for start in range(0, anchors.count(), BLOCK):
        block = Rows.of(anchors.where(F.col("position").between(start + 1, start + BLOCK)).orderBy("vec_id").toArrow(), width)
        count = len(block.ids)
        best = _first(rows, width, block, np.full((count, 1), -NEVER), np.full((count, 1), NEVER), positives, True).toArrow()
        anchor = np.searchsorted(block.ids, best["anchor_id"].to_numpy())
        slot, score = best["place"].to_numpy() - 1, best["score"].to_numpy()
        low, high = np.full((count, positives), NEVER), np.full((count, positives), -NEVER)
        low[anchor, slot], high[anchor, slot] = -(-percent[0] * score // 100), percent[1] * score // 100
        chosen = spark.createDataFrame(best.select(["anchor_id", "found_id", "score"]).append_column("slot", pa.array(slot.astype(np.int32))))
        near = _first(rows, width, block, low, high, negatives, False).withColumnsRenamed({"found_id": "negative_id", "score": "negative_score", "place": "rank"})
        near.join(F.broadcast(chosen), ["anchor_id", "slot"]).select(
            "anchor_id", F.col("found_id").alias("positive_id"), "rank", "negative_id", F.col("score").alias("positive_score"), "negative_score"
        ).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
