"""The nearest tracks of every track by audio features.

The feature space is cut into cells of about equally many points, by splits at the medians of a
sample. Every point is first compared with its own cell, which bounds how far its neighbours can
be. Only cells within that distance are asked as well, so the result is exact while most pairs of
points never meet. Tracks with equal features count as one point. However many they are, the
first few of them are enough neighbours for all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.operators.audio import AUDIO_FEATURES
from tracklake.session import work_root

# Points of a cell, on average.
CELL_POINTS = 2000
# Points that the cells are laid out by, for each cell and altogether.
SAMPLE_POINTS, MOST_SAMPLED = 32, 500_000
# Points that are compared with a cell at once.
BLOCK = 512


class Cells:
    """A binary tree of boxes. The children of node ``i`` are ``2 * i + 1`` and ``2 * i + 2``."""

    def __init__(self, sample: np.ndarray, depth: int):
        nodes, width = 2 ** (depth + 1) - 1, sample.shape[1]
        self.depth = depth
        self.low, self.high = np.full((nodes, width), -np.inf), np.full((nodes, width), np.inf)
        self.axis, self.cut = np.zeros(nodes, np.int64), np.full(nodes, np.inf)
        members = {0: sample}
        for node in range(2**depth - 1):
            points = members.pop(node)
            if len(points):
                self.axis[node] = axis = int(np.ptp(points, axis=0).argmax())
                self.cut[node] = np.median(points[:, axis])
            axis, cut = self.axis[node], self.cut[node]
            right = points[:, axis] >= cut
            for child, inside in ((2 * node + 1, ~right), (2 * node + 2, right)):
                members[child] = points[inside]
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node + 1, axis] = self.low[2 * node + 2, axis] = cut

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] >= self.cut[node])
        return node

    def within(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a point's number and a cell nearer to it than its radius."""
        point, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            point, node = np.repeat(point, 2), np.stack((2 * node + 1, 2 * node + 2), 1).ravel()
            apart = np.maximum(np.maximum(self.low[node] - points[point], points[point] - self.high[node]), 0)
            near = np.sqrt((apart**2).sum(1)) < radius[point]
            point, node = point[near], node[near]
        return point, node


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, len(AUDIO_FEATURES)))


def _nearest(points: np.ndarray, cell: pd.DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Distance and id of the ``count`` tracks of a cell nearest to each point, or of all if they
    are fewer."""
    ids = np.concatenate(cell["ids"].to_numpy())
    others = np.repeat(_matrix(cell["vector"]), [len(i) for i in cell["ids"]], axis=0)
    count = min(count, len(ids))
    distances, names = np.zeros((len(points), count)), np.empty((len(points), count), object)
    for at in range(0, len(points), BLOCK):
        part = points[at : at + BLOCK]
        apart = np.sqrt(sum((part[:, k, None] - others[:, k]) ** 2 for k in range(part.shape[1])))
        best = np.argpartition(apart, count - 1, axis=1)[:, :count]
        distances[at : at + BLOCK], names[at : at + BLOCK] = np.take_along_axis(apart, best, 1), ids[best]
    return distances, names


def similar_tracks(tracks: DataFrame, neighbours: int = 10) -> DataFrame:
    """``id, neighbor_id, distance``: the nearest other tracks of each track, up to ``neighbours``.

    ``tracks`` has one row for each id. Those that lack an audio feature, or have one that is no
    finite number, take no part. The distance is Euclidean. Which of several equally distant
    tracks are returned is open.
    """
    spark, wanted = tracks.sparkSession, neighbours + 1  # a track is its own nearest one
    work_root(spark)
    finite = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}) AND abs({c}) < double('Infinity')" for c in AUDIO_FEATURES)
    known = tracks.where(finite).select("id", F.array(*[F.col(c) + 0.0 for c in AUDIO_FEATURES]).alias("vector"))
    order = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = known.withColumn("order", order).where(F.col("order") <= wanted).groupBy("vector").agg(
        F.collect_list("id").alias("ids")
    ).checkpoint()
    count = points.count()
    depth = int(np.ceil(np.log2(count / CELL_POINTS))) if count > CELL_POINTS else 0
    some = points.select("vector").orderBy(F.xxhash64("vector")).limit(min(SAMPLE_POINTS * 2**depth, MOST_SAMPLED))
    cells = Cells(_matrix(some.toPandas()["vector"]), depth)

    def place(parts):
        for part in parts:
            yield part.assign(cell=cells.of(_matrix(part["vector"])))

    def compare_inside(cell: pd.DataFrame) -> pd.DataFrame:
        vectors, own = _matrix(cell["vector"]), cell["cell"].iloc[0]
        distances, ids = _nearest(vectors, cell, wanted)
        radius = distances.max(axis=1) if distances.shape[1] == wanted else np.full(len(cell), np.inf)
        point, asked = cells.within(vectors, radius)
        point, asked = point[asked != own], asked[asked != own]
        return pd.DataFrame({
            "vector": cell["vector"].to_numpy(), "distances": list(distances), "ids": list(ids), "radius": radius,
            "asked": np.split(asked[np.argsort(point, kind="stable")], np.cumsum(np.bincount(point, minlength=len(cell)))[:-1]),
        })

    def compare_across(asking: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(cell):
            return pd.DataFrame({"vector": [], "distances": [], "ids": []}, dtype=object)
        distances, ids = _nearest(_matrix(asking["vector"]), cell, wanted)
        near = distances < asking["radius"].to_numpy()[:, None]
        return pd.DataFrame({
            "vector": asking["vector"], "distances": [d[n] for d, n in zip(distances, near)], "ids": [i[n] for i, n in zip(ids, near)],
        })[near.any(axis=1)]

    found = "vector array<double>, distances array<double>, ids array<string>"
    placed = points.mapInPandas(place, "vector array<double>, ids array<string>, cell long").checkpoint()
    inside = placed.groupBy("cell").applyInPandas(compare_inside, f"{found}, radius double, asked array<long>").checkpoint()
    asking = inside.select("vector", "radius", F.explode("asked").alias("cell"))
    across = asking.groupBy("cell").cogroup(placed.groupBy("cell")).applyInPandas(compare_across, found)
    pairs = inside.select("vector", "distances", "ids").unionByName(across).select("vector", F.arrays_zip("distances", "ids").alias("near"))
    # Each cell adds a few tracks at most, and few cells are near.
    nearest = pairs.groupBy("vector").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, wanted).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["ids"] != F.col("id")), 1, neighbours)
    return known.join(nearest, "vector").select("id", F.explode(others).alias("n")).select(
        "id", F.col("n.ids").alias("neighbor_id"), F.col("n.distances").alias("distance")
    )
