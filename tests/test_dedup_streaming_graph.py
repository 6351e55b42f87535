import datetime as dt
import os
from collections import deque

from helpers import raw_tracks_df
from pyspark.sql import functions as F

from tracklake.operators import analytics as A
from tracklake.operators import cleaning as C
from tracklake.operators import dedup as DD
from tracklake.operators import graph as G
from tracklake.operators import sketches as S
from tracklake.plans import cleaning as PC
from tracklake.sources import delivered as D
from tracklake.streaming import jobs as J


def _deliveries(spark):
    base = dt.datetime(2026, 1, 1)
    rows = [
        # id, name, popularity, hours after base, source file
        ("k1", "Old", "1", 0, "incoming/tracks/2026-01-01/tracks-a.csv"),
        ("k1", "New", "2", 5, "incoming/tracks/2026-01-01/tracks-a-r.csv"),
        ("k1", "Tie", "3", 5, "incoming/tracks/2026-01-01/tracks-b-r.csv"),
        ("k1", " ", "4", 9, "incoming/tracks/2026-01-02/tracks-c-r.csv"),
        ("k2", "Only", "5", 1, "incoming/tracks/2026-01-01/tracks-a.csv"),
        (None, "No id", "6", 2, "incoming/tracks/2026-01-01/tracks-a.csv"),
    ]
    tracks = raw_tracks_df(spark, [[r[0], r[1], r[2], "200000", "['a1']"] for r in rows],
                           ["id", "name", "popularity", "duration_ms", "id_artists"]).collect()
    full = [tuple(t) + (r[4], base + dt.timedelta(hours=r[3])) for t, r in zip(tracks, rows)]
    schema = ", ".join(f"{c} string" for c in C.TRACK_RAW_COLUMNS) + ", source_file string, received_at timestamp"
    return spark.createDataFrame(full, schema)


def test_latest_versions_and_upsert(spark):
    df = _deliveries(spark)
    latest = {r["id"]: r["name"] for r in DD.latest_track_versions(df).collect()}
    assert latest == {"k1": " ", "k2": "Only"}
    merged = DD.upsert_tracks(None, df)
    assert {r["id"]: r["name"] for r in merged.collect()} == {"k1": "Tie", "k2": "Only"}
    again = DD.upsert_tracks(merged, df.orderBy(F.rand(1)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    report = {r["id"]: (r["rows"], r["versions"]) for r in DD.duplicate_delivery_report(df).collect()}
    assert report == {"k1": (4, 4)}


def test_streaming_ingest_equals_batch_and_survives_restart(spark, scratch, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    source = f"{base}/{{track_rows.parquet}}"
    first = J.clean_ingest(spark, source, scratch).count()
    second = J.clean_ingest(spark, source, scratch)
    batch = PC.clean_tracks(spark, base)
    assert first == second.count() == batch.count()
    streamed = second.drop("source_file", "received_at")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def _components_brute(pairs_by_row):
    adj = {}
    for artists in pairs_by_row:
        for a in artists:
            adj.setdefault(a, set()).update(x for x in artists if x != a)
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, todo = {start}, deque([start])
        while todo:
            v = todo.popleft()
            for w in adj[v]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        root = min(seen)
        for v in seen:
            comp[v] = root
    return comp, adj


def test_components_and_distance_match_brute_force(spark, data_dir):
    clean = PC.clean_tracks(spark, os.path.join(data_dir, "sf0.001"))
    lists = [r["id_artists"] for r in clean.select("id_artists").collect()]
    want, adj = _components_brute(lists)
    rows = G.credit_rows(clean)
    got = {r["artist_id"]: r["component"] for r in G.connected_components(rows).collect()}
    assert got == want
    source = sorted(adj, key=lambda a: (-len(adj[a]), a))[0]
    hops = {source: 0}
    todo = deque([source])
    while todo:
        v = todo.popleft()
        for w in adj[v]:
            if w not in hops:
                hops[w] = hops[v] + 1
                todo.append(w)
    src = spark.createDataFrame([(source,)], "artist_id string")
    assert {r["artist_id"]: r["hops"] for r in G.hops_from(rows, src).collect()} == hops


def test_pairs_match_brute_force(spark, data_dir):
    clean = PC.clean_tracks(spark, os.path.join(data_dir, "sf0.001"))
    per_track = {}
    for r in clean.filter(F.col("id").isNotNull()).collect():
        per_track.setdefault(r["id"], set()).update(r["id_artists"])
    want = {}
    for artists in per_track.values():
        s = sorted(artists)
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                want[(a, b)] = want.get((a, b), 0) + 1
    got = {(r["artist_a"], r["artist_b"]): r["tracks"] for r in A.collaboration_pairs(clean).collect()}
    assert got == want


def test_sketches_within_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    clean = PC.clean_tracks(spark, base)
    exact = C.credited_artist_ids(clean).count()
    est = S.approx_distinct_credited_artists(clean).first()["estimate"]
    assert abs(est - exact) <= 0.05 * exact
    credits = C.track_credits(clean)
    n = credits.count()
    counts = {r["artist_id"]: r["c"] for r in credits.groupBy("artist_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    heavy = {r["artist_id"]: r["estimate"] for r in S.heavy_credited_artists(credits).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    assert all(counts[a] >= 0.005 * n and abs(counts[a] - e) <= 0.001 * n for a, e in heavy.items())
    raw = D.raw_tracks(spark, base)
    days = S.approx_distinct_tracks_per_day(raw).collect()
    exact_days = {r["day"]: r["n"] for r in raw.filter(F.col("id").isNotNull()).groupBy(
        S.utc_day("received_at").alias("day")).agg(F.count_distinct("id").alias("n")).collect()}
    assert all(abs(r["estimate"] - exact_days[r["day"]]) <= 0.05 * exact_days[r["day"]] for r in days)


def test_streams_over_many_shuffled_files_equal_batch(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    raw = D.raw_tracks(spark, base)
    landing = f"{scratch}/landing"
    raw.repartition(6, F.rand(11)).write.parquet(landing)
    upserted = J.track_upsert(spark, landing, f"{scratch}/upsert", compact_every=2, files_per_trigger=1)
    want = DD.upsert_tracks(None, raw)
    assert upserted.exceptAll(want).count() == 0 and want.exceptAll(upserted).count() == 0
    hours = J.hourly_arrivals(spark, landing, f"{scratch}/hours", files_per_trigger=1)
    want_hours = raw.groupBy(F.window("received_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(C.passes_cleaning(), 1)).alias("clean_rows"),
        F.count_distinct("id").alias("distinct_ids"))
    assert sorted(map(tuple, hours.collect())) == sorted(map(tuple, want_hours.collect()))
