"""Reports that check deliveries and published batches, on small made-up tables and plain Python."""

import datetime as dt
import os
from collections import defaultdict

from helpers import raw_tracks_df
from pyspark.sql import functions as F

from tracklake.operators import cleaning as C
from tracklake.operators import views as V
from tracklake.plans import catalog, cleaning, reports
from tracklake.schemas import ARTIST_SQL_TYPES, TRACK_SQL_TYPES
from tracklake.sources import delivered as D


def exports(spark, types, rows):
    """Published rows from partial records; columns not given are NULL."""
    full = [(*(r.get(c) for c in types), "b1", dt.datetime(2026, 1, 1)) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in types) + ", batch_id string, exported_at timestamp")


def test_values_that_do_not_convert(spark, scratch):
    tracks = [
        {"id": "t1", "popularity": "1.5", "explicit": "maybe", "energy": "1e400"},
        {"id": "t2", "popularity": " 7 ", "explicit": "YES", "energy": "NaN", "release_date": "2020-01-01"},
        {"id": None, "duration_ms": "99999999999", "release_date": "2020-01-01 ", "release_year": "NaN"},
    ]
    exports(spark, TRACK_SQL_TYPES, tracks).write.parquet(f"{scratch}/track_exports.parquet")
    exports(spark, ARTIST_SQL_TYPES, [{"id": "a1", "followers": "5.0", "popularity": ""}]).write.parquet(f"{scratch}/artist_exports.parquet")
    got = {tuple(r) for r in cleaning.typed_value_violations(spark, scratch).collect()}
    assert got == {
        ("b1", "tracks", "t1", "popularity", "1.5"), ("b1", "tracks", "t1", "explicit", "maybe"), ("b1", "tracks", "t1", "energy", "1e400"),
        ("b1", "tracks", None, "duration_ms", "99999999999"), ("b1", "tracks", None, "release_date", "2020-01-01 "),
        ("b1", "tracks", None, "release_year", "NaN"), ("b1", "artists", "a1", "popularity", ""),
    }


def test_clean_tracks_that_would_block_a_load(spark, scratch):
    header = ["id", "name", "duration_ms", "id_artists", "popularity", "release_date"]
    rows = [("t1", "A", "abc", "['a']", "1", "2020"), ("t2", "B", "60000", "['a']", "1.5", "2020-01-01 "), ("t3", "", "60000", "['a']", "x", "2020")]
    stamped = raw_tracks_df(spark, rows, header).withColumn("source_file", F.lit("f")).withColumn("received_at", F.lit(dt.datetime(2026, 1, 1)))
    stamped.write.parquet(f"{scratch}/track_rows.parquet")
    got = {(r.id, r.column_name, r.value) for r in cleaning.load_blockers(spark, scratch).collect()}
    assert got == {("t1", "duration_ms", "abc"), ("t2", "popularity", "1.5"), ("t2", "release_date", "2020-01-01 ")}


def test_followers_of_latest_versions(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")

    def latest(rows):
        found = {}
        for r in rows:
            if r.id is not None and (r.id not in found or (found[r.id].received_at, found[r.id].source_file) < (r.received_at, r.source_file)):
                found[r.id] = r
        return found

    followers = {i: r.followers for i, r in latest(D.raw_artists(spark, base).collect()).items()}
    tracks = latest(D.raw_tracks(spark, base).collect())
    clean = C.clean_tracks(spark.createDataFrame(list(tracks.values()), D.raw_tracks(spark, base).schema))
    want = defaultdict(list)
    for t in clean.collect():
        for a in t.id_artists:
            if a in followers:
                want[t.id].append(followers[a])
    totals = {t: round(sum(map(float, filter(None, f))), 6) if any(f) else None for t, f in want.items()}
    found = reports.latest_track_followers(spark, base).select("id", F.round("total_followers", 6).alias("total"))
    assert {r.id: r.total for r in found.collect()} == totals


def test_reports_by_name_follow_every_load(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.01")
    tables = {"track_exports": D.track_exports(spark, source), "artist_exports": D.artist_exports(spark, source)}
    first = tables["track_exports"].agg(F.min("exported_at")).first()[0]
    sizes = []
    for part in (F.col("exported_at") == F.lit(first), F.col("exported_at") > F.lit(first)):
        for name, rows in tables.items():
            rows.where(part).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        counts = {r["view"]: r["rows"] for r in catalog.refresh_catalog_views(spark, scratch).collect()}
        tracks, artists = catalog.loaded_tracks(spark, scratch), catalog.loaded_artists(spark, scratch)
        assert counts == {
            "track_followers": V.track_followers(tracks, artists).count(),
            "tracks_with_followers": V.tracks_with_followers(tracks, artists).count(),
            "most_energetic_per_year": V.most_energetic_per_year(tracks).count(),
        }
        assert {n: spark.table(n).count() for n in counts} == counts
        sizes.append(counts["track_followers"])
    assert 0 < sizes[0] < sizes[1]
