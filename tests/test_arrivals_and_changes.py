"""Jobs that depend on when rows arrived, against short Python versions.

All names and values of small tables are made up for the tests.
"""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tracklake.operators import arrivals, daily_changes, missing_artists
from tracklake.operators import cleaning as C
from tracklake.schemas import ARTIST_RAW_COLUMNS, DELIVERY_COLUMNS, TRACK_COLUMNS, TRACK_RAW_COLUMNS
from tracklake.sources import delivered as D
from tracklake.streaming.complete_tracks import complete_tracks

START = dt.datetime(2026, 1, 1)


def made_up_deliveries(spark, seed, tracks=300, artists=120):
    """Few ids, delivered again and again with other values, some of them at the same time."""
    rng = random.Random(seed)
    at = lambda: START + dt.timedelta(days=rng.randrange(5), minutes=rng.choice([0, 30, 600, 601]), microseconds=rng.randrange(3))
    track_rows = []
    for _ in range(tracks):
        row = dict.fromkeys(TRACK_RAW_COLUMNS, "1") | {
            "id": rng.choice([None, *"abcdefgh"]), "name": rng.choice(["Song", "Song", " "]), "duration_ms": "90000",
            "popularity": rng.choice(["1", "2", None]),
            "id_artists": rng.choice(["[]", "['p']", "['p', 'q']", "['q', 'q', 'r']", "['never']", "['p'", None]),
            "artists": rng.choice(["['P']", "['P', \"Q's\"]", "['Q', 'Q', 'R']", "['N\\'']", "[]", "junk", None]),
        }
        track_rows.append((*row.values(), rng.choice(["f1", "f2"]), at()))
    track_rows += track_rows[::7]
    artist_rows = [
        (rng.choice([None, "p", "q", "r", "s"]), rng.choice(["5.0", "7.0", "0.0", "-1", "x", None]), "[]", rng.choice(["P", None]), "1", rng.choice(["f1", "f2"]), at())
        for _ in range(artists)
    ]
    seen = set()  # artist rows that tie completely may resolve to any one of them
    artist_rows = [r for r in artist_rows if (r[0], *r[5:]) not in seen and not seen.add((r[0], *r[5:]))]
    schema = lambda columns: ", ".join(f"{c} string" for c in columns) + ", source_file string, received_at timestamp"
    return spark.createDataFrame(track_rows, schema(TRACK_RAW_COLUMNS)), spark.createDataFrame(artist_rows, schema(ARTIST_RAW_COLUMNS))


@pytest.fixture(params=["made up", "one artist", "no artists", "no tracks", "delivered"])
def deliveries(request, spark, data_dir):
    if request.param == "delivered":
        base = os.path.join(data_dir, "sf0.001")
        return D.raw_tracks(spark, base), D.raw_artists(spark, base)
    tracks, artists = made_up_deliveries(spark, 4, artists=3 if request.param == "one artist" else 120)
    return tracks.where(F.lit(request.param != "no tracks")), artists.where(F.lit(request.param != "no artists"))


def number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def test_followers_at_arrival_match_a_search_in_all_rows(deliveries):
    tracks, artists = deliveries
    records = defaultdict(list)
    for a in artists.collect():
        records[a.id].append((a.received_at, a.source_file, number(a.followers)))
    want = Counter()
    for t in C.clean_tracks(tracks.dropDuplicates(), keep=DELIVERY_COLUMNS).collect():
        known = {}
        for a in set(t.id_artists):
            so_far = [r for r in records[a] if r[0] <= t.received_at]
            if so_far:
                known[a] = max(so_far, key=lambda r: r[:2])[2]
        numbers = [known[a] for a in t.id_artists if known.get(a) is not None]
        want[t.id, t.source_file, t.received_at, t.popularity, len(known), sum(numbers) if numbers else None] += 1
    assert Counter(map(tuple, arrivals.followers_at_arrival(tracks, artists).collect())) == want


def test_asked_times_are_dealt_out_once_for_hours_and_walk(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    asked = spark.createDataFrame(
        [("p", at(0)), ("p", at(90)), ("p", at(90)), ("p", at(200)), ("q", at(5)), ("q", None), (None, at(5))], "id string, at timestamp")
    records = spark.createDataFrame([("p", at(60), 1), ("p", at(100), 2), ("p", at(100), 3), ("q", at(6), 4), (None, at(5), 5), ("q", None, 6)], "id string, at timestamp, record int")
    found = arrivals.records_as_of(asked, records)
    assert sorted(map(tuple, found.collect())) == [("p", at(90), 1), ("p", at(200), 3)]
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_an_artist_asked_for_very_often_is_spread_over_hours(spark):
    asked = spark.range(200_000).selectExpr("'hot' AS id", "timestamp_micros(id * 60000000) AS at")
    records = spark.range(0, 200_000, 997).selectExpr("'hot' AS id", "timestamp_micros(id * 60000000) AS at", "id AS record")
    found = arrivals.records_as_of(asked, records)
    assert found.count() == 200_000
    assert found.where("record != unix_micros(at) div 60000000 div 997 * 997").isEmpty()


def test_missing_artists_take_the_name_most_tracks_give(spark, deliveries, scratch):
    import ast

    tracks, artists = deliveries
    have = {a.id for a in artists.select("id").collect()}
    crediting, named = defaultdict(set), defaultdict(lambda: defaultdict(set))
    clean = C.clean_tracks(tracks)
    for t in clean.where("id IS NOT NULL").collect():
        try:
            names = ast.literal_eval(t.artists)
        except (TypeError, ValueError, SyntaxError):
            names = []
        for i, a in enumerate(t.id_artists):
            if a not in have:
                crediting[a].add(t.id)
                if len(names) == len(t.id_artists):
                    named[a][names[i]].add(t.id)
    want = set()
    for a, ids in crediting.items():
        name, agreeing = min(((n, len(v)) for n, v in named[a].items()), key=lambda x: (-x[1], x[0].encode()), default=(None, 0))
        want.add((a, name, len(ids), agreeing))
    assert set(map(tuple, missing_artists.restore_missing_artists(spark, clean, artists, scratch).collect())) == want
    records = spark.read.parquet(f"{scratch}/artists")
    assert records.dtypes == [("id", "string"), ("followers", "double"), ("genres", "string"), ("name", "string"), ("popularity", "int")]
    assert set(map(tuple, records.collect())) == {(a, None, None, name, None) for a, name, _, _ in want}


def catalog_of(tracks, artists):
    """The catalog that the given rows lead to: newest tracks, and the newest artists they credit."""
    order = lambda values: [(v is not None, v) for v in values]
    newest = lambda rows, columns: {
        k: tuple(r[c] for c in columns)
        for r in sorted((r for r in rows if r.id is not None), key=lambda r: order([r.received_at, r.source_file, *(r[c] for c in columns)]))
        for k in [r.id]
    }
    found = newest(tracks, TRACK_COLUMNS)
    credited = {a for t in found.values() for a in t[TRACK_COLUMNS.index("id_artists")]}
    return {("tracks", k): v for k, v in found.items()} | {("artists", k): v for k, v in newest(artists, ARTIST_RAW_COLUMNS).items() if k in credited}


def test_daily_changes_lead_from_each_day_to_the_next(spark, deliveries, scratch):
    tracks, artists = deliveries
    clean, artist_rows = C.clean_tracks(tracks, keep=DELIVERY_COLUMNS).collect(), artists.collect()
    want, before = {}, {}
    for day in sorted({r.received_at.date() for r in [*clean, *artist_rows]}):
        now = catalog_of(*([r for r in rows if r.received_at.date() <= day] for rows in (clean, artist_rows)))
        for key in before.keys() | now.keys():
            if before.get(key) != now.get(key):
                want[day, *key] = "added" if key not in before else "removed" if key not in now else "changed"
        before = now
    for _ in range(2):  # a rerun replaces what the first run wrote
        listed = daily_changes.publish_daily_changes(spark, tracks, artists, scratch).collect()
    assert len(listed) == len(want) and {(r.day, r.dataset, r.id): r.change for r in listed} == want

    copy, changes = {}, []
    for name, columns in (("tracks", TRACK_COLUMNS), ("artists", ARTIST_RAW_COLUMNS)):
        if any(d == name and c != "removed" for (_, d, _), c in want.items()):
            changes += [(r.day, name, r.id, tuple(r[c] for c in columns)) for r in spark.read.parquet(f"{scratch}/{name}").collect()]
    if "removed" in want.values():
        changes += [(r.day, r.dataset, r.id, None) for r in spark.read.parquet(f"{scratch}/removed").collect()]
    for _, name, key, values in sorted(changes, key=lambda c: c[0]):
        copy[name, key] = values
    assert {k: v for k, v in copy.items() if v is not None} == before


def test_tracks_complete_in_any_order_of_arrival(spark, deliveries, scratch):
    tracks, artists = deliveries
    first = {r[0]: r[1] for r in artists.groupBy("id").agg(F.min("received_at")).collect()}
    received, complete = {}, {}
    for t in C.clean_tracks(tracks, keep=["received_at"]).where("id IS NOT NULL").collect():
        received[t.id] = min(received.get(t.id, t.received_at), t.received_at)
        if all(a in first for a in t.id_artists):
            at = max([t.received_at, *(first[a] for a in t.id_artists)])
            complete[t.id] = min(complete.get(t.id, at), at)
    want = {(k, received[k], at) for k, at in complete.items()}

    # The artists of half the files arrive only after the first run has ended.
    landed = f"{scratch}/tracks", f"{scratch}/artists"
    part = F.pmod(F.xxhash64("received_at", "source_file"), F.lit(2))
    for half in (0, 1):
        tracks.where(part == half).repartition(2).write.mode("append").parquet(landed[0])
        artists.where(part != half).repartition(2).write.mode("append").parquet(landed[1])
        found = complete_tracks(spark, *landed, f"{scratch}/out", files_per_trigger=1)
    for _ in range(2):  # the second time there is nothing new to read
        assert sorted(map(tuple, found.collect())) == sorted(want)
        found = complete_tracks(spark, *landed, f"{scratch}/out")
