"""Catalogs and publishes that later sessions find, and recovery of rejected batches."""

import datetime as dt
import os
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracklake.operators import dedup as DD
from tracklake.operators import loading as L
from tracklake.operators import publish as P
from tracklake.operators import recovery as R
from tracklake.operators import stored_catalog as S
from tracklake.operators import views as V
from tracklake.schemas import ARTIST_RAW_COLUMNS, TRACK_COLUMNS
from tracklake.sources import delivered as D

LATER = """
import sys
from tracklake.operators.stored_catalog import open_catalog
from tracklake.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2)
print("FOUND", sorted((name, kind, spark.table(name).count()) for name, kind in open_catalog(spark, sys.argv[1]).items()))
"""


def test_a_later_process_finds_tables_and_reports(spark, data_dir, scratch):
    base, root = os.path.join(data_dir, "sf0.001"), f"{scratch}/catalog"
    tracks, artists = D.track_exports(spark, base), D.artist_exports(spark, base)
    S.store_definitions(spark, root)
    later = spark.newSession()
    S.open_catalog(later, root)
    assert later.table("track_followers").count() == 0
    # Batches come in two sessions; the names opened before show what was loaded since.
    first = tracks.agg(F.min("exported_at")).first()[0]
    for part in (F.col("exported_at") <= F.lit(first), F.lit(True), F.lit(True)):
        L.load_batches(spark, tracks.where(part), artists.where(part), root)
    loaded = L.catalog_table(spark, root, L.TRACKS), L.catalog_table(spark, root, L.ARTISTS)
    want = {
        "tracks": loaded[0], "artists": loaded[1], "track_followers": V.track_followers(*loaded),
        "tracks_with_followers": V.tracks_with_followers(*loaded), "most_energetic_per_year": V.most_energetic_per_year(loaded[0]),
    }
    for name, rows in want.items():
        found = later.table(name)
        assert found.columns == rows.columns and Counter(map(str, found.collect())) == Counter(map(str, rows.collect())), name
    done = subprocess.run([sys.executable, "-c", LATER, root], capture_output=True, text=True, check=True)
    listed = sorted((n, "table" if n in L.TABLE_TYPES else "view", r.count()) for n, r in want.items())
    assert f"FOUND {listed}" in done.stdout


def test_damaged_catalogs_are_not_taken_for_new_ones(spark, data_dir, scratch):
    import shutil
    base, root = os.path.join(data_dir, "sf0.001"), f"{scratch}/catalog"
    exports = D.track_exports(spark, base), D.artist_exports(spark, base)
    S.store_definitions(spark, root)
    L.load_batches(spark, *exports, root)
    # Copies of the test's own catalog, each without one part.
    for lost, error in (("ledger", "no ledger"), ("definitions", "PATH_NOT_FOUND"), ("tracks", "PATH_NOT_FOUND")):
        copy = f"{scratch}/without-{lost}"
        shutil.copytree(root, copy, ignore=lambda folder, names: [lost] if folder == root else [])
        with pytest.raises(Exception, match=error):
            L.load_batches(spark, *exports, copy) if lost == "ledger" else S.open_catalog(spark.newSession(), copy)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        S.open_catalog(spark, f"{scratch}/nothing")


def test_published_catalog_loads_as_one_batch(spark, data_dir, scratch):
    base, out = os.path.join(data_dir, "sf0.01"), f"{scratch}/out"
    tracks, artists = D.raw_tracks(spark, base), D.raw_artists(spark, base)
    some = P.publish_loadable(spark, tracks.where("id < 'M'"), artists, out).collect()
    counts = {r.dataset: r for r in P.publish_loadable(spark, tracks, artists, out).collect()}
    entries = DD.upsert_tracks(None, tracks)
    assert counts["tracks"].published + counts["tracks"].quarantined == entries.count() > some[0].published
    assert counts["tracks"].quarantined == spark.read.parquet(f"{out}/_quarantine/tracks").count() > 0
    published = P.read_published(spark, out)
    assert [p.columns for p in published] == [TRACK_COLUMNS, ARTIST_RAW_COLUMNS]
    assert [p.count() for p in published] == [counts[t].published for t in ("tracks", "artists")]
    credited = published[0].select(F.explode(F.from_json("id_artists", "array<string>")).alias("id")).distinct()
    assert published[1].join(credited, "id", "left_anti").count() == 0
    assert credited.join(DD.latest_artist_versions(artists), "id").count() == counts["artists"].published + counts["artists"].quarantined
    report = L.load_batches(spark, *P.published_batch(spark, out), f"{scratch}/catalog").collect()
    assert [(r.status, r.track_rows, r.artist_rows) for r in report] == [("loaded", counts["tracks"].published, counts["artists"].published)]


def test_empty_text_and_bad_values_are_quarantined(spark, scratch):
    from helpers import raw_artists_df, raw_tracks_df
    header = ["id", "name", "duration_ms", "id_artists", "popularity"]
    rows = [("t1", "A", "60000", "['a', 'b', '']", ""), ("", "B", "60000", "['c']", "1"), ("t3", "C", "60000", "['d']", "1.5")]
    stamp = lambda df: df.withColumn("source_file", F.lit("f")).withColumn("received_at", F.lit(dt.datetime(2026, 1, 1)))
    tracks = stamp(raw_tracks_df(spark, rows, header))
    artists = stamp(raw_artists_df(spark, [("a", "5.0"), ("b", "many"), ("c", "1"), ("d", "1"), ("", "1")], ["id", "followers"]))
    got = sorted(tuple(r) for r in P.publish_loadable(spark, tracks, artists, scratch).collect())
    assert got == [("artists", 1, 2), ("tracks", 1, 2)]
    assert [r.id for r in P.read_published(spark, scratch)[1].collect()] == ["a"]


def test_rows_of_rejected_batches(spark, scratch):
    def exports(table, rows):
        types = L.TABLE_TYPES[table]
        full = [tuple({"id": i, "popularity": p}.get(c) for c in types) + (b, dt.datetime(2026, 1, day)) for b, day, i, p in rows]
        return spark.createDataFrame(full, ", ".join(f"{c} string" for c in types) + ", batch_id string, exported_at timestamp")

    tracks = exports("tracks", [
        ("b1", 1, "t1", "1"), ("b1", 1, None, "1"), ("b1", 1, "t2", "x"), ("b1", 1, "t3", "1"), ("b1", 1, "t3", "2"), ("b1", 1, "t4", "1"),
        ("b2", 2, "t1", "9"), ("b2", 2, "t5", "1"), ("b2", 2, None, "x"), ("b2", 2, "t2", "2"),
        ("good", 3, "t4", "3"),
    ])
    artists = exports("artists", [("b2", 2, "t1", "1"), ("good", 3, "a1", "1"), ("b3", 4, "a1", "1"), ("b3", 4, "a2", "1")])
    root = f"{scratch}/catalog"
    L.load_batches(spark, tracks, artists, root)
    want = {
        ("b1", "tracks", 1, 1, 2, 1, 1), ("b2", "tracks", 2, 1, 0, 0, 1),
        ("b2", "artists", 1, 0, 0, 0, 0), ("b3", "artists", 1, 0, 0, 0, 1),
    }
    for _ in range(2):
        assert {tuple(r) for r in R.recover_rejected(spark, tracks, artists, root).collect()} == want
        found = L.catalog_table(spark, root, L.TRACKS).collect()
        assert sorted((r.id, r.popularity) for r in found) == [("t1", 1), ("t2", 2), ("t4", 3), ("t5", 1)]
    aside = spark.read.parquet(f"{root}/set_aside/tracks").where("outcome = 'bad_value'").collect()
    assert [(r.id, r.popularity, r.batch_id) for r in aside] == [("t2", "x", "b1")]
