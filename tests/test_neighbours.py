"""Nearest tracks against comparing every track with all others."""

import os

import numpy as np

from tracklake.operators import neighbours as N
from tracklake.operators.audio import AUDIO_FEATURES
from tracklake.plans import catalog


def check(tracks, count=10):
    """Every returned distance is exact, and none is beyond the true last neighbour's."""
    rows = tracks.select("id", *AUDIO_FEATURES).collect()
    points = {r.id: np.array(r[1:], float) for r in rows if None not in r[1:] and np.isfinite(np.array(r[1:], float)).all()}
    ids, matrix = list(points), np.array(list(points.values())).reshape(-1, len(AUDIO_FEATURES))
    found = {i: [] for i in ids}
    for r in N.similar_tracks(tracks, count).collect():
        assert r.id != r.neighbor_id and abs(np.linalg.norm(points[r.id] - points[r.neighbor_id]) - r.distance) < 1e-12
        found[r.id].append((r.neighbor_id, r.distance))
    for i, near in found.items():
        assert len({n for n, _ in near}) == len(near) == min(count, len(ids) - 1)
        if near:
            exact = np.sort(np.sqrt(((matrix - points[i]) ** 2).sum(1)))[len(near)]
            assert max(d for _, d in near) <= exact + 1e-12
    return len(ids)


def made_up(spark, points):
    rows = [(f"t{i:05}", *map(float, p)) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "id string, " + ", ".join(f"{c} double" for c in AUDIO_FEATURES))


def test_neighbours_across_many_cells(spark, monkeypatch):
    monkeypatch.setattr(N, "CELL_POINTS", 40)
    rng = np.random.default_rng(1)
    spread = rng.random((700, 6)).round(2)
    # Many equal tracks, a few equal ones, and points that differ in one feature alone.
    line = np.tile(spread[3], (80, 1))
    line[:, 2] = np.linspace(0, 1, 80)
    points = np.concatenate([spread, np.tile(spread[0], (300, 1)), np.tile(spread[1], (5, 1)), line])
    points[5, 0], points[6, 1] = np.nan, np.inf
    assert check(made_up(spark, points)) == len(points) - 2


def test_few_tracks(spark):
    assert check(made_up(spark, np.zeros((4, 6)))) == 4
    assert check(made_up(spark, np.eye(6))) == 6
    assert N.similar_tracks(made_up(spark, np.eye(6)).where("id = 't00001'")).count() == 0
    assert N.similar_tracks(made_up(spark, np.eye(6)).where("false")).count() == 0


def test_catalog_tracks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(N, "CELL_POINTS", 100)
    assert check(catalog.loaded_tracks(spark, os.path.join(data_dir, "sf0.01"))) > 500
