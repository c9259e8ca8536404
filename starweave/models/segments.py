"""User segmentation by k-means clustering of the users' factor vectors.

Spark aggregates the vectors into a grid of bounded size, on which many initializations can be tried cheaply. The best
result is then refined by Lloyd's algorithm over all vectors, with one aggregation per iteration.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.sources.exports import write_json_record

GRID_CELLS = 32_768
NUM_RESTARTS = 20
MAX_ITERATIONS = 50
# Stop once an iteration reduces the sum of squared distances by less than this fraction.
TOLERANCE = 1e-3


@dataclass(frozen=True)
class Segments:
    """Fitted segments. Vectors are assigned to the nearest of the ``anchors``; ``centers`` are the segment means."""

    anchors: list[list[float]]
    centers: list[list[float]]

    def place(self, vectors: DataFrame) -> DataFrame:
        """Add ``segment`` and ``center`` to rows with ``features``. Ties go to the lowest segment index."""
        centers = F.lit(self.centers).cast("array<array<double>>")
        return vectors.withColumn(
            "segment", _nearest_anchor_index(self.anchors)
        ).withColumn("center", F.get(centers, "segment"))

    def save(self, spark: SparkSession, path: str) -> None:
        write_json_record(spark, vars(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            *spark.read.schema(
                "anchors array<array<double>>, centers array<array<double>>"
            )
            .json(path)
            .first()
        )


def fit_segments(vectors: DataFrame, rank: int, k: int = 8, seed: int = 42) -> Segments:
    """Cluster ``features`` into ``k`` non-empty segments, or one per distinct vector if there are fewer than ``k``."""
    dims = [F.col("features")[i] for i in range(rank)]
    mean = F.array(*map(F.avg, dims)).alias("mean")
    lows, highs = vectors.agg(
        F.array(*map(F.min, dims)), F.array(*map(F.max, dims))
    ).first()
    if None in lows:
        return Segments([], [])
    steps = int(GRID_CELLS ** (1 / rank)) - 1
    cell = F.array(
        *[
            F.rint((dim - low) / (high - low or 1) * steps)
            for dim, low, high in zip(dims, lows, highs)
        ]
    )
    cells = sorted(vectors.groupBy(cell).agg(mean, F.count("*")).collect())
    anchors = _fit_weighted_kmeans(
        np.array([row[1] for row in cells]),
        np.array([row[2] for row in cells]),
        k,
        seed,
    )

    sse = (F.count("*") * sum(map(F.var_pop, dims))).alias("squares")
    cost = np.inf
    extremes = F.min("features").alias("lowest"), F.max("features").alias("highest")
    for _ in range(MAX_ITERATIONS + k):
        clusters = sorted(
            vectors.groupBy(_nearest_anchor_index(anchors).alias("segment"))
            .agg(mean, sse, *extremes)
            .collect()
        )
        segments = Segments(
            [anchors[row.segment] for row in clusters], [row.mean for row in clusters]
        )
        anchors, previous_cost, cost = (
            segments.centers,
            cost,
            sum(row.squares for row in clusters),
        )
        splittable = [row for row in clusters if row.lowest != row.highest]
        if len(clusters) < k and splittable:
            to_split = max(splittable, key=lambda row: row.squares)
            anchors = [row.mean for row in clusters if row is not to_split] + [
                to_split.lowest,
                to_split.highest,
            ]
        elif cost >= previous_cost * (1 - TOLERANCE):
            break
    return segments


def _nearest_anchor_index(anchors: list[list[float]]) -> Column:
    def squared_distance(anchor: list[float]) -> Column:
        return sum(
            (F.col("features")[i] - value) ** 2 for i, value in enumerate(anchor)
        )

    candidates = [
        F.struct(squared_distance(anchor).alias("distance"), F.lit(i).alias("i"))
        for i, anchor in enumerate(anchors)
    ]
    return (
        F.array_min(F.array(*candidates))["i"] if anchors else F.lit(None).cast("int")
    )


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[list[float]]:
    """Return at most ``k`` centers for the weighted points, from the best of several k-means++ restarts."""
    rng, runs = np.random.default_rng(seed), []

    def squared_distances(centers: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centers) ** 2).sum(axis=2)

    for _ in range(NUM_RESTARTS):
        center_indices, sampling_weights = [], weights
        while len(center_indices) < k and sampling_weights.any():
            center_indices.append(
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(points[center_indices]).min(
                axis=1
            )
        centers = points[center_indices]
        for _ in range(MAX_ITERATIONS):
            membership = weights * (
                squared_distances(centers).argmin(axis=1)
                == np.arange(len(centers))[:, None]
            )
            membership = membership[membership.any(axis=1)]
            centers = membership @ points / membership.sum(axis=1, keepdims=True)
        runs.append(
            (weights @ squared_distances(centers).min(axis=1), sorted(centers.tolist()))
        )
    return min(runs)[1]
