"""Hard negatives: rows of another label that score close to an anchor's best rows of its own.

A score is the integer inner product of two vectors.  Every vector is cut into segments, and each segment's
mean and deviation are kept.  For two vectors, the products of the means, plus or minus the products of the
deviations, bound the score.  Pairs whose bounds leave the range that is still looked for are dropped; the
others are bounded again by shorter segments and at last scored exactly.

Anchors are taken in blocks of bounded size, which are broadcast.  Each task holds the best rows it
has seen per anchor, and only these are shuffled.

Rows with a null label, a null vector or a component that is null or not finite take no part.  Missing components of
shorter vectors count as zero.  Equal scores come by ``vec_id``; repeated rows count each time, but
anchors with the same ``vec_id`` are one.  Scores beyond 62 bits are cut to that range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flockstat.llm.common import stored
from flockstat.operators.ordering import top_k_within
from flockstat.session import ship_package

#: Anchors of a block, and how many of them and of the rows are scored together.
BLOCK_ANCHORS, TILE_ANCHORS, TILE_ROWS = 8192, 512, 4096

#: Segments per vector at each level of the bounds.
SEGMENTS = (4, 16)

#: Pairs are scored one by one if at most one in this many is left, else as a matrix.
SPARSE = 16

_END = 1 << 62

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Vectors as rows of integers ``floor(256 * x)``, cut or filled with zeros to ``width``."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=1)) if width is None else width
    values = np.floor(256 * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[column < width], column[column < width]] = values[column < width]
    return out


def summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each vector's segments, so scaled that their products add up."""
    width = -(-vectors.shape[1] // segments)
    cut = np.pad(vectors, ((0, 0), (0, segments * width - vectors.shape[1]))).reshape(len(vectors), segments, width)
    means = cut.mean(axis=2, keepdims=True)
    return means[:, :, 0] * np.sqrt(width), np.sqrt(((cut - means) ** 2).sum(axis=2))


def longest(vectors: np.ndarray) -> float:
    return float(np.sqrt((vectors**2).sum(axis=1).max(initial=0)))


def products(rows: np.ndarray, anchors: np.ndarray, most: float) -> np.ndarray:
    """Exact inner products; ``most`` bounds their size."""
    if most < 1 << 24:
        return (rows.astype(np.float32) @ anchors.astype(np.float32).T).astype(np.int64)
    if most < 1 << 53:
        return (rows @ anchors.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(rows) @ whole(anchors).T, -_END, _END).astype(np.int64)


@dataclass
class Anchors:
    """Some anchors and, for each, ranges of scores of which the best rows are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    positives: np.ndarray
    positive_scores: np.ndarray

    def part(self, start: int, size: int) -> Anchors:
        return Anchors(*(values[start:start + size] for values in vars(self).values()))


class BestRows:
    """The first ``most`` rows of every range of some anchors, among all rows seen."""

    def __init__(self, anchors: Anchors, most: int, same_label: bool):
        self.anchors, self.most, self.same_label = anchors, most, same_label
        self.low = anchors.low.copy()
        self.found = [np.empty(0, np.int64)] * 3
        self.summaries = [summary(anchors.vectors, segments) for segments in SEGMENTS]
        self.longest = longest(anchors.vectors)

    def wanted(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of rows and anchors that may be among the best, with their exact scores."""
        own = self.anchors
        alive = (labels[:, None] == own.labels) == self.same_label
        alive &= ids[:, None] != own.ids
        low, high = self.low.min(axis=1), own.high.max(axis=1)
        most = longest(vectors) * self.longest
        margin = 1 + 1e-9 * most  # bounds are rounded
        for segments, (means, deviations) in zip(SEGMENTS, self.summaries):
            row_means, row_deviations = summary(vectors, segments)
            middle, spread = row_means @ means.T, row_deviations @ deviations.T + margin
            alive &= (middle + spread >= low) & (middle - spread <= high)
        rows, columns = np.nonzero(alive)
        if len(rows) * SPARSE > alive.size or most >= 1 << 53:
            return rows, columns, products(vectors, own.vectors, most)[rows, columns]
        return rows, columns, np.einsum("ij,ij->i", vectors[rows], own.vectors[columns]).astype(np.int64)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        rows, columns, scores = self.wanted(ids, labels, vectors)
        found = [self.found]
        for j in range(self.low.shape[1]):
            held = (scores >= self.low[columns, j]) & (scores <= self.anchors.high[columns, j])
            found.append([columns[held] * self.low.shape[1] + j, scores[held], ids[rows[held]]])
        target, score, row = (np.concatenate(parts) for parts in zip(*found))
        order = np.lexsort((row, -score, target))
        target = target[order]
        rank = np.arange(len(target)) - np.searchsorted(target, target)
        self.found = [target[rank < self.most], score[order][rank < self.most], row[order][rank < self.most]]
        last = rank == self.most - 1
        self.low.reshape(-1)[target[last]] = score[order][last]

    def rows(self) -> pa.RecordBatch:
        target, score, row = self.found
        at, own = np.divmod(target, self.low.shape[1]), self.anchors
        values = [own.ids[at[0]], own.positives[at], own.positive_scores[at], row, score]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def best_rows(vectors: DataFrame, anchors: Anchors, most: int, same_label: bool) -> DataFrame:
    """The first ``most`` rows of every range of every anchor: columns of ``FOUND`` and ``rank``."""
    spark = vectors.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        parts = [BestRows(own.part(start, TILE_ANCHORS), most, same_label) for start in range(0, len(own.ids), TILE_ANCHORS)]
        size = 8 * most  # the first rows are many that are wanted: begin with few
        for batch in batches:
            ids, labels = (batch.column(name).to_numpy() for name in ("vec_id", "label"))
            rows = matrix(batch.column("embedding"), own.vectors.shape[1])
            start = 0
            while start < len(ids):
                for part in parts:
                    part.add(ids[start:start + size], labels[start:start + size], rows[start:start + size])
                start, size = start + size, min(2 * size, TILE_ROWS)
        yield from (part.rows() for part in parts)

    found = vectors.mapInArrow(search, FOUND)
    return top_k_within(found, [F.desc("score"), F.asc("vec_id")], ["anchor_id", "positive_id"], most, pos="rank")


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """The best rows of another label for each anchor and each of its ``positives`` best rows of its own label.

    Their scores lie between ``low`` and ``high`` hundredths of the positive's.
    """
    vectors = usable(rows)
    chosen = vectors.where(is_anchor)
    blocks = max(1, -(-chosen.count() // block_anchors))
    found = []
    for block in range(blocks):
        table = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).dropDuplicates(["vec_id"]).toArrow().combine_chunks()
        n = table.num_rows
        ids, labels = (table["vec_id"].to_numpy(), table["label"].to_numpy())
        whole = matrix(table["embedding"].combine_chunks()) if n else np.zeros((0, 1))
        none = np.zeros((n, 1), np.int64)
        near = best_rows(vectors, Anchors(ids, labels, whole, none - _END, none + _END, none, none), positives, True)
        at = {anchor: i for i, anchor in enumerate(ids.tolist())}
        low_ends, high_ends = np.full((n, positives), _END), np.full((n, positives), -_END)
        own, scores = np.zeros((n, positives), np.int64), np.zeros((n, positives), np.int64)
        for row in near.collect():  # at most ``positives`` rows per anchor of the block
            place = at[row.anchor_id], row.rank - 1
            own[place], scores[place] = row.vec_id, row.score
            low_ends[place], high_ends[place] = -(-low * row.score // 100), high * row.score // 100
        far = best_rows(vectors, Anchors(ids, labels, whole, low_ends, high_ends, own, scores), negatives, False)
        found.append(stored(far, "hard-negatives"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                      "positive_score", F.col("score").alias("negative_score"))
