"""Artist history, genre shares and duplicate recordings against short Python versions.

All names and values of small tables are made up for the tests.
"""

import datetime as dt
import os
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tracklake.operators import dedup as DD
from tracklake.operators import genres as G
from tracklake.operators import history as H
from tracklake.operators import recordings as R
from tracklake.sources import delivered as D

ARTIST = "id string, followers string, genres string, name string, popularity string, source_file string, received_at timestamp"


def history_of(rows):
    """Versions by sorting the rows of each artist and comparing neighbours."""
    newest = {}
    for r in rows:
        if r.id is not None:
            key = (r.id, r.received_at)
            newest[key] = max(newest.get(key, (r.source_file, r)), (r.source_file, r), key=lambda x: x[0])
    found, current = [], {}
    for (artist, at), (_, r) in sorted(newest.items(), key=lambda x: x[0]):
        values = (r.followers, r.genres, r.name, r.popularity)
        if artist in current and current[artist][2] == values:
            continue
        if artist in current:
            current[artist][-1] = at
        current[artist] = [artist, current[artist][1] + 1 if artist in current else 1, values, at, None]
        found.append(current[artist])
    return sorted(((a, v, *values, start, end) for a, v, values, start, end in found), key=lambda r: r[:2])


def test_history_matches_neighbour_comparison(spark, data_dir):
    rng, start = random.Random(1), dt.datetime(2026, 1, 1)
    # One artist changes back and forth, mostly on a few days; values can be null.
    made_up = [
        (f"x{i % 3}" if i % 9 else None, rng.choice(["1", "2", None]), "[]", "N", "5", f"f{rng.randrange(3)}",
         start + dt.timedelta(days=rng.choice([0, 0, 0, 1, 7]), minutes=rng.randrange(600)))
        for i in range(600)
    ]
    seen, rows = set(), []
    for r in made_up:  # rows that tie completely may resolve to any one of them
        if (r[0], r[5], r[6]) not in seen:
            seen.add((r[0], r[5], r[6]))
            rows.append(r)
    small = spark.createDataFrame(rows, ARTIST)
    delivered = D.raw_artists(spark, os.path.join(data_dir, "sf0.01"))
    for table in (small, small.unionByName(small).orderBy("followers"), delivered, small.where("false")):
        got = sorted((tuple(r) for r in H.artist_history(table).select("artist_id", "version", "followers", "genres", "name", "popularity", "valid_from", "valid_to").collect()), key=lambda r: r[:2])
        assert got == history_of(table.collect())


def parsed_names(text):
    """Names of a list, read character by character."""
    found, at, text = [], 1, (text or "").strip(" \t\n\r\x0b\x0c")
    if text[:1] != "[":
        return []
    skip = lambda i: i + len(text[i:]) - len(text[i:].lstrip(" \t\n\r\x0b\x0c"))
    at = skip(at)
    while text[at : at + 1] in ("'", '"') and text[at : at + 1]:
        quote, name, at = text[at], "", at + 1
        while at < len(text) and text[at] != quote:
            if text[at] == "\\":
                at += 1
            name += text[at : at + 1]
            at += 1
        if at >= len(text):
            return []
        found.append(name)
        at = skip(at + 1)
        if text[at : at + 1] != ",":
            break
        at = skip(at + 1)
        if text[at : at + 1] not in ("'", '"') or at >= len(text):
            return []
    return list(dict.fromkeys(found)) if text[at:] == "]" else []


def test_genre_lists_with_mixed_quotes(spark):
    rng = random.Random(2)
    parts = ["'", '"', "\\", ",", " ", "[", "]", "rock", "é", "', '", "'pop'", '"r&b"', "'a\\'b'"]
    texts = ["['pop', \"children's\", 'it\\'s', 'a,b', 'pop']", "[]", " [ ] ", "", None, "pop", "['a',]", "['a' 'b']", "['a\\\\']", "['a\\']", "['']", "[q]", "[''']", "['x'] y"]
    texts += ["[" + "".join(rng.choices(parts, k=rng.randint(0, 6))) + "]" for _ in range(4000)]
    texts += ["[" + ", ".join(f"'genre {i}'" for i in range(5000)) + "]", "['" + "x" * 200_000 + "']"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", G.quoted_names(F.col("text")).alias("names"))
    got = {r.i: r.names for r in rows.collect()}
    assert [t for i, t in enumerate(texts) if got[i] != parsed_names(t)] == []


def test_genre_shares_match_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    tracks = DD.upsert_tracks(None, D.raw_tracks(spark, base)).cache()
    artists = DD.latest_artist_versions(D.raw_artists(spark, base)).cache()
    genres = {r.id: set(parsed_names(r.genres)) for r in artists.collect()}
    of, by, all_tracks = defaultdict(set), defaultdict(set), defaultdict(int)
    for t in tracks.where("release_year IS NOT NULL").collect():
        decade = t.release_year // 10 * 10
        all_tracks[decade] += 1
        for a in set(t.id_artists):
            for g in genres.get(a, ()):
                of[g, decade].add(t.id)
                by[g, decade].add(a)
    want = {k: (len(of[k]), len(by[k]), len(of[k]) / all_tracks[k[1]]) for k in of}
    assert {(r.genre, r.decade): (r.tracks, r.artists, r.share) for r in G.genre_shares_by_decade(tracks, artists).collect()} == want


def recordings_of(rows):
    """Recordings by comparing every track with every other one."""
    def key(r):
        name = re.sub(r"[\s﻿]+", " ", r.name.strip(" \t\n 　﻿")).lower()
        return name, frozenset(r.id_artists)

    def duration(r):
        return float(r.duration_ms) if re.fullmatch(r" *[0-9.]+ *", r.duration_ms or "") else None

    label = {r.id: r.id for r in rows}
    for a in rows:
        for b in rows:
            if key(a) == key(b) and a.id_artists and None not in (duration(a), duration(b)) and abs(duration(a) - duration(b)) <= 2000:
                old, new = sorted((label[a.id], label[b.id]), reverse=True)
                label = {k: new if v == old else v for k, v in label.items()}
    copies = defaultdict(int)
    for v in label.values():
        copies[v] += 1
    return {k: (v, copies[v]) for k, v in label.items() if copies[v] > 1}


def test_recordings_match_all_comparisons(spark):
    rng = random.Random(3)
    names = ["Song", " song ", "SONG", "So  ng", "So\tng", "Song - Remastered", "Söng", "song​"]
    artists = [["a"], ["a", "a"], ["a", "b"], ["b", "a"], [], ["b"]]
    rows = [
        (f"t{i}", rng.choice(names), rng.choice(artists), rng.choice([str(rng.randrange(60_000, 90_000)), "70000.0", " 71000", "abc", None, "NaN"]))
        for i in range(150)
    ]
    rows += [(f"chain{i:03}", "Chain", ["c"], str(60_000 + 2000 * i)) for i in range(40)]
    rows += [(f"edge{i}", "Edge", ["c"], str(60_000 + 2001 * i)) for i in range(3)]
    table = spark.createDataFrame(rows, "id string, name string, id_artists array<string>, duration_ms string")
    got = {r.id: (r.recording_id, r.copies) for r in R.duplicate_recordings(table).collect()}
    assert got == recordings_of(table.collect()) and got["chain039"] == ("chain000", 40) and "edge1" not in got


def test_one_very_common_recording(spark):
    table = spark.range(50_000).selectExpr("lpad(id, 6, '0') AS id", "'Intro' AS name", "array('a') AS id_artists", "string(60000 + id % 7) AS duration_ms")
    found = R.duplicate_recordings(table).groupBy("recording_id", "copies").count().collect()
    assert [tuple(r) for r in found] == [("000000", 50_000, 50_000)]
