"""Catalog reports against DuckDB SQL over the same loaded tables."""

import json
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tracklake.operators import analytics as A
from tracklake.operators import loading as L
from tracklake.operators import sketches as S
from tracklake.operators import views as V
from tracklake.sources import delivered as D
from tracklake.streaming import jobs as J

# A table of (track_id, artist_id) that the fixture fills from the parsed id lists.
CREDITS = "credits"
TOTALS = f"""(SELECT c.track_id AS id, sum(a.followers) AS total_followers
             FROM {CREDITS} c JOIN artists a ON a.id = c.artist_id GROUP BY c.track_id)"""

SQL = {
    "max_energy_by_year": "SELECT release_year, max(energy) FROM tracks GROUP BY release_year",
    "matched_credits": f"SELECT c.track_id, c.artist_id, a.followers FROM {CREDITS} c JOIN artists a ON a.id = c.artist_id",
    "orphan_catalog_credits": f"""SELECT artist_id, count(DISTINCT track_id), count(*) FROM {CREDITS}
                                  WHERE artist_id NOT IN (SELECT id FROM artists) GROUP BY artist_id""",
    "yearly_catalog_summary": """SELECT release_year, count(*), avg(energy), avg(duration_ms),
              sum(CAST(explicit AS INT)) / count(explicit),
              count(*) FILTER (WHERE danceability = 'Low'), count(*) FILTER (WHERE danceability = 'Medium'),
              count(*) FILTER (WHERE danceability = 'High'), count(*) FILTER (WHERE danceability = 'Unknown')
              FROM tracks GROUP BY release_year""",
    "energy_rank_within_year": """SELECT id, release_year, energy,
              percent_rank() OVER (PARTITION BY release_year ORDER BY energy)
              FROM tracks WHERE release_year IS NOT NULL AND energy IS NOT NULL""",
    "followers_by_band": f"""SELECT t.danceability, count(*), count(x.total_followers), sum(x.total_followers),
              sum(x.total_followers) / nullif(count(x.total_followers), 0)
              FROM tracks t JOIN {TOTALS} x ON x.id = t.id GROUP BY t.danceability""",
    "top_followed_tracks_per_year": f"""SELECT * FROM (
              SELECT t.release_year, CAST(rank() OVER (PARTITION BY t.release_year ORDER BY x.total_followers DESC) AS INT) AS r,
                     t.id, t.name, x.total_followers
              FROM tracks t JOIN {TOTALS} x ON x.id = t.id
              WHERE t.release_year IS NOT NULL AND x.total_followers IS NOT NULL) WHERE r <= 10""",
}


def _jobs(tracks, artists):
    totals = V.track_followers(tracks, artists).select("id", "total_followers")
    return {
        "max_energy_by_year": V.max_energy_by_year(tracks),
        "matched_credits": V.matched_credits(tracks, artists),
        "orphan_catalog_credits": V.orphan_catalog_credits(tracks, artists),
        "yearly_catalog_summary": A.yearly_catalog_summary(tracks),
        "energy_rank_within_year": A.energy_rank_within_year(tracks),
        "followers_by_band": A.followers_by_band(V.track_followers(tracks, artists)),
        "top_followed_tracks_per_year": A.top_followed_tracks_per_year(tracks, totals),
    }


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def loaded(spark, data_dir):
    import tempfile
    root = tempfile.mkdtemp(prefix="tracklake-test-")
    base = os.path.join(data_dir, "sf0.01")
    L.load_batches(spark, D.track_exports(spark, base), D.artist_exports(spark, base), root)
    tracks = L.catalog_table(spark, root, L.TRACKS)
    artists = L.catalog_table(spark, root, L.ARTISTS)
    con = duckdb.connect()
    con.register("tracks_df", tracks.toArrow())
    con.register("artists_df", artists.toArrow())
    con.execute("CREATE TABLE tracks AS SELECT * FROM tracks_df")
    con.execute("CREATE TABLE artists AS SELECT * FROM artists_df")
    con.execute("CREATE TABLE credits (track_id VARCHAR, artist_id VARCHAR)")
    con.executemany("INSERT INTO credits VALUES (?, ?)", [
        (r["id"], artist) for r in tracks.select("id", "id_artists").collect() for artist in json.loads(r["id_artists"])
    ])
    return tracks, artists, con


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(loaded, name):
    tracks, artists, con = loaded
    got = _rows(tuple(r) for r in _jobs(tracks, artists)[name].collect())
    want = _rows(con.execute(SQL[name]).fetchall())
    assert got == want


def test_quantiles_within_rank_bounds(loaded):
    tracks, _, _ = loaded
    exact = {}
    for r in tracks.filter(F.col("release_year").isNotNull() & F.col("energy").isNotNull()
                           & ~F.isnan("energy")).select("release_year", "energy").collect():
        exact.setdefault(r[0], []).append(r[1])
    for r in S.approx_energy_quantiles_by_year(tracks).collect():
        values = sorted(exact[r["release_year"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_hourly_arrivals_equal_batch_counts(spark, data_dir, scratch):
    from tracklake.operators.cleaning import passes_cleaning
    base = os.path.join(data_dir, "sf0.001")
    got = J.hourly_arrivals(spark, f"{base}/{{track_rows.parquet}}", scratch)
    raw = D.raw_tracks(spark, base)
    want = raw.groupBy(F.window("received_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(passes_cleaning(), 1)).alias("clean_rows"),
        F.count_distinct("id").alias("distinct_ids"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
