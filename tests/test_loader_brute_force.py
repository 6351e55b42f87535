"""The set-based loader against a sequential one-batch-at-a-time loader written in Python."""

import json
import math
import os
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from tracklake.operators import loading as L
from tracklake.operators import views as V
from tracklake.schemas import ARTIST_SQL_TYPES, TRACK_SQL_TYPES
from tracklake.sources import delivered as D

# ASCII white space and digits, anchored at the very end of the text.
_S = r"[ \t\n\x0b\x0c\r]*"
INT = re.compile(rf"{_S}[+-]?[0-9]+{_S}\Z")
DOUBLE = re.compile(rf"{_S}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_S}\Z")
NAN = re.compile(rf"{_S}nan{_S}\Z", re.I)
INF = re.compile(rf"{_S}([+-]?)infinity{_S}\Z", re.I)
WORDS = {"true": True, "t": True, "yes": True, "y": True, "1": True,
         "false": False, "f": False, "no": False, "n": False, "0": False}


def convert(text, sql_type):
    """(ok, value) by the load's conversion rules."""
    if text is None or sql_type == "string":
        return True, text
    if sql_type.startswith("varchar"):
        return len(text) <= int(sql_type[8:-1]), text
    if sql_type == "int":
        if not INT.match(text):
            return False, None
        v = int(text.strip(" \t\n\x0b\x0c\r"))
        return (-(2**31) <= v < 2**31), v
    if sql_type == "double":
        if NAN.match(text):
            return True, float("nan")
        m = INF.match(text)
        if m:
            return True, float("-inf") if m.group(1) == "-" else float("inf")
        if not DOUBLE.match(text):
            return False, None
        v = float(text.strip(" \t\n\x0b\x0c\r"))
        return not math.isinf(v), v
    if sql_type == "boolean":
        w = text.strip(" \t\n\x0b\x0c\r").lower()
        return w in WORDS, WORDS.get(w)
    raise ValueError(sql_type)


def sequential_load(base):
    tracks = pq.read_table(f"{base}/track_exports.parquet").to_pylist()
    artists = pq.read_table(f"{base}/artist_exports.parquet").to_pylist()
    batches = {}
    for table, rows in (("tracks", tracks), ("artists", artists)):
        for r in rows:
            b = batches.setdefault(r["batch_id"], {"at": r["exported_at"], "tracks": [], "artists": []})
            b[table].append(r)
    loaded = {"tracks": {}, "artists": {}}
    outcome = {}
    for bid in sorted(batches, key=lambda b: (batches[b]["at"], b)):
        reasons = set()
        for table, types in (("tracks", TRACK_SQL_TYPES), ("artists", ARTIST_SQL_TYPES)):
            rows = batches[bid][table]
            if not all(convert(r[c], t)[0] for r in rows for c, t in types.items()):
                reasons.add("bad_value")
            ids = [r["id"] for r in rows]
            if any(i is None for i in ids):
                reasons.add("null_id")
            present = [i for i in ids if i is not None]
            if len(present) != len(set(present)):
                reasons.add("duplicate_id")
            if any(i in loaded[table] for i in present):
                reasons.add("already_loaded")
        if not reasons:
            for table, types in (("tracks", TRACK_SQL_TYPES), ("artists", ARTIST_SQL_TYPES)):
                for r in batches[bid][table]:
                    loaded[table][r["id"]] = {c: convert(r[c], t)[1] for c, t in types.items()}
        outcome[bid] = ("rejected" if reasons else "loaded", sorted(reasons),
                        len(batches[bid]["tracks"]), len(batches[bid]["artists"]))
    return outcome, loaded


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_loader_matches_sequential_loading(spark, data_dir, scratch, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    want_outcome, want_tables = sequential_load(base)
    report = L.load_batches(spark, D.track_exports(spark, base), D.artist_exports(spark, base), scratch)
    got_outcome = {r["batch_id"]: (r["status"], list(r["reasons"]), r["track_rows"], r["artist_rows"])
                   for r in report.collect()}
    assert got_outcome == want_outcome
    for table in ("tracks", "artists"):
        got = {r["id"]: r.asDict() for r in L.catalog_table(spark, scratch, table).collect()}
        assert set(got) == set(want_tables[table])
        for i, row in want_tables[table].items():
            assert all(_same(got[i][c], v) for c, v in row.items()), (table, i)


def expected_views(tracks, artists):
    """The three catalog reports worked out row by row."""
    followers = {a["id"]: a["followers"] for a in artists}
    totals, followed, best = [], [], {}
    for t in tracks:
        found = [followers[i] for i in json.loads(t["id_artists"]) if i in followers]
        known = [f for f in found if f is not None]
        if found:
            total = sum(known) if known else None
            totals.append((t["id"], t["name"], t["popularity"], t["energy"], t["danceability"], total))
        if any(f > 0 for f in known):
            followed.append((*t, sum(f for f in known if f > 0)))
        if t["release_year"] is not None and t["energy"] is not None:
            best.setdefault(t["release_year"], []).append(t)
    top = [tuple(t) for rows in best.values() for t in rows if t["energy"] == max(r["energy"] for r in rows)]
    return {"track_followers": totals, "tracks_with_followers": followed, "most_energetic_per_year": top}


def test_views_match_rows_worked_out_in_python(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    L.load_batches(spark, D.track_exports(spark, base), D.artist_exports(spark, base), scratch)
    tracks = L.catalog_table(spark, scratch, L.TRACKS)
    artists = L.catalog_table(spark, scratch, L.ARTISTS)
    want = expected_views(tracks.collect(), artists.collect())
    got = {
        "track_followers": V.track_followers(tracks, artists),
        "tracks_with_followers": V.tracks_with_followers(tracks, artists),
        "most_energetic_per_year": V.most_energetic_per_year(tracks),
    }
    for view, rows in want.items():
        assert rows
        assert sorted(map(repr, (tuple(r) for r in got[view].collect()))) == sorted(map(repr, rows)), view
