"""Jobs without an SQL statement, checked by held-out accuracy, brute force or round trips."""

import os

import numpy as np
from pyspark.sql import functions as F

from tracklake.operators import audio as AU
from tracklake.operators import dedup as DD
from tracklake.operators import graph as G
from tracklake.operators import publish as P
from tracklake.plans import cleaning as PC
from tracklake.plans import learning, publishing, reports, streaming
from tracklake.sources import delivered as D


def test_popularity_model_beats_mean_on_held_out(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    pred = learning.popularity_model(spark, base)
    examples = AU.popularity_examples(DD.latest_track_versions(D.raw_tracks(spark, base)))
    mean = examples.filter(~AU.is_held_out()).agg(F.avg("label")).first()[0]
    held = examples.filter(AU.is_held_out())
    joined = held.join(pred, "id")
    assert joined.count() == held.count() == pred.count()
    model_mae, base_mae = joined.agg(
        F.avg(F.abs(F.col("label") - F.col("predicted"))), F.avg(F.abs(F.col("label") - F.lit(mean)))
    ).first()
    assert model_mae <= 0.8 * base_mae


def test_collaboration_rank_matches_power_iteration(spark, data_dir):
    clean = PC.clean_tracks(spark, os.path.join(data_dir, "sf0.001"))
    rows = G.credit_rows(clean)
    pairs = [(r["row"], r["artist_id"]) for r in rows.collect()]
    artists = sorted({a for _, a in pairs})
    row_keys = sorted({k for k, _ in pairs})
    ai = {a: i for i, a in enumerate(artists)}
    ri = {k: i for i, k in enumerate(row_keys)}
    m = np.zeros((len(row_keys), len(artists)))
    for k, a in pairs:
        m[ri[k], ai[a]] = 1.0
    a_deg, r_deg = m.sum(axis=0), m.sum(axis=1)
    n = len(artists)
    score = np.full(n, 1.0 / n)
    for _ in range(300):  # 0.85 ** 300 is far below any difference that matters
        mass_rows = m @ (score / a_deg)
        score = 0.15 / n + 0.85 * (m.T @ (mass_rows / r_deg))
    for tolerance in (1e-4, 1e-9):
        got = {r["artist_id"]: r["score"] for r in G.collaboration_rank(rows, tolerance).collect()}
        # Ten more steps would change the scores by less than a fifth of the last ten steps' change.
        assert np.abs(np.array([got[a] for a in artists]) - score).sum() <= tolerance / 4


def test_audio_clusters_cover_every_valid_track(spark, data_dir):
    from tracklake.operators import loading as L
    base = os.path.join(data_dir, "sf0.01")
    import tempfile
    root = tempfile.mkdtemp(prefix="tracklake-test-")
    L.load_batches(spark, D.track_exports(spark, base), D.artist_exports(spark, base), root)
    tracks = L.catalog_table(spark, root, L.TRACKS)
    clusters = AU.audio_clusters(tracks, k=5)
    valid = AU.audio_vectors(tracks).count()
    assert clusters.count() == valid
    assert {r["cluster"] for r in clusters.collect()} <= set(range(5))


def test_streaming_upsert_and_archive_ingest_equal_batch(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    streamed = streaming.streaming_track_upsert(spark, base)
    batch = reports.upsert_catalog_tracks(spark, base)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    a = {r["dataset"]: r["rows"] for r in streaming.streaming_archive_ingest(spark, base).collect()}
    b = {r["dataset"]: r["rows"] for r in publishing.archive_clean_publish(spark, base).collect()}
    assert a == b


def test_publish_folders_read_back_as_their_rows(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    counts = {r["dataset"]: r["rows"] for r in P.publish(
        spark, D.raw_tracks(spark, base, False), D.raw_artists(spark, base, False), scratch).collect()}
    tracks, artists = P.read_published(spark, scratch)
    want_t = PC.published_tracks(spark, base)
    want_a = PC.kept_artists(spark, base)
    assert counts == {"tracks": want_t.count(), "artists": want_a.count()}
    assert tracks.exceptAll(want_t).count() == 0 and want_t.exceptAll(tracks).count() == 0
    assert artists.exceptAll(want_a).count() == 0 and want_a.exceptAll(artists).count() == 0


def test_archive_stream_over_many_files_publishes_like_batch(spark, data_dir, scratch):
    from tracklake.operators import cleaning as C
    from tracklake.schemas import ARTIST_RAW_COLUMNS, TRACK_RAW_COLUMNS
    from tracklake.sources import archives as Z
    from tracklake.streaming import jobs as J
    base = os.path.join(data_dir, "sf0.1")
    archives = D.archive_files(spark, base)
    archives.repartition(4, F.rand(3)).write.parquet(f"{scratch}/landing")
    counts = J.archive_ingest(spark, f"{scratch}/landing", f"{scratch}/ingest", files_per_trigger=1)
    tracks, artists = J.archive_published(spark, f"{scratch}/ingest")
    clean = C.clean_tracks(Z.scan_member_csv(archives, Z.TRACKS_MEMBER, TRACK_RAW_COLUMNS).select(*TRACK_RAW_COLUMNS))
    want_t = C.published_form(clean)
    want_a = C.kept_artists(Z.scan_member_csv(archives, Z.ARTISTS_MEMBER, ARTIST_RAW_COLUMNS), clean)
    assert tracks.exceptAll(want_t).count() == 0 and want_t.exceptAll(tracks).count() == 0
    assert artists.exceptAll(want_a).count() == 0 and want_a.exceptAll(artists).count() == 0
    assert {r["dataset"]: r["rows"] for r in counts.collect()} == {
        "tracks": want_t.count(), "artists": want_a.count()}
    for got, want in zip(P.read_published(spark, f"{scratch}/ingest"), (want_t, want_a)):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    epochs = len(J.commits.committed_folders(spark, f"{scratch}/ingest/counts"))
    assert epochs >= 4
