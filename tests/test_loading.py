import datetime as dt
import glob

from pyspark.sql import functions as F

from tracklake.operators import loading as L
from tracklake.schemas import ARTIST_SQL_TYPES, TRACK_SQL_TYPES

TRACK_COLS = list(TRACK_SQL_TYPES)
ARTIST_COLS = list(ARTIST_SQL_TYPES)


def _track(tid, **over):
    rec = {c: "1" for c in TRACK_COLS}
    rec.update({"id": tid, "name": f"n{tid}", "artists": "\"['A']\"", "id_artists": '["a"]',
                "release_date": "2001-01-01", "danceability": "Low", "explicit": "0"})
    rec.update(over)
    return rec


def _exports(spark, batches):
    """batches: list of (batch_id, hour, [track dicts], [artist dicts])."""
    t_rows, a_rows = [], []
    for bid, hour, tracks, artists in batches:
        at = dt.datetime(2026, 1, 1, hour)
        t_rows += [tuple(t[c] for c in TRACK_COLS) + (bid, at) for t in tracks]
        a_rows += [tuple(a[c] for c in ARTIST_COLS) + (bid, at) for a in artists]
    t_schema = ", ".join(f"{c} string" for c in TRACK_COLS) + ", batch_id string, exported_at timestamp"
    a_schema = ", ".join(f"{c} string" for c in ARTIST_COLS) + ", batch_id string, exported_at timestamp"
    return spark.createDataFrame(t_rows, t_schema), spark.createDataFrame(a_rows, a_schema)


def _artist(aid, followers="10.0", popularity="5"):
    return {"id": aid, "followers": followers, "genres": "[]", "name": aid, "popularity": popularity}


BATCHES = [
    ("b1", 1, [_track("x1"), _track("x2")], [_artist("p1")]),
    ("b2", 2, [_track("x3", popularity="1.5")], []),
    ("b3", 3, [_track("x1")], []),
    ("b4", 4, [_track("y1"), _track("y1"), _track(None)], []),
    ("b5", 5, [_track("z1")], [_artist("p2")]),
    ("b6", 6, [_track("z1"), _track("w1")], []),
    ("b7", 7, [_track("w1")], [_artist("p1", popularity="1.5")]),
    ("b8", 8, [_track("w1")], []),
]


def test_batches_load_or_reject_as_a_whole(spark, scratch):
    te, ae = _exports(spark, BATCHES)
    report = {r["batch_id"]: r for r in L.load_batches(spark, te, ae, scratch).collect()}
    status = {b: (r["status"], list(r["reasons"])) for b, r in report.items()}
    assert status == {
        "b1": ("loaded", []),
        "b2": ("rejected", ["bad_value"]),
        "b3": ("rejected", ["already_loaded"]),
        "b4": ("rejected", ["duplicate_id", "null_id"]),
        "b5": ("loaded", []),
        "b6": ("rejected", ["already_loaded"]),
        "b7": ("rejected", ["already_loaded", "bad_value"]),
        "b8": ("loaded", []),
    }
    assert report["b4"]["track_rows"] == 3 and report["b1"]["artist_rows"] == 1
    tracks = L.catalog_table(spark, scratch, L.TRACKS)
    assert sorted(r["id"] for r in tracks.collect()) == ["w1", "x1", "x2", "z1"]
    assert tracks.schema["popularity"].dataType.simpleString() == "int"
    artists = L.catalog_table(spark, scratch, L.ARTISTS)
    assert sorted(r["id"] for r in artists.collect()) == ["p1", "p2"]
    kv = {(r["batch_id"], r["table_name"], r["id"], r["violation"]) for r in L.key_violations(spark, scratch).collect()}
    assert ("b4", "tracks", None, "null_id") in kv
    assert ("b4", "tracks", "y1", "duplicate_id") in kv
    assert ("b6", "tracks", "z1", "already_loaded") in kv
    assert ("b7", "artists", "p1", "already_loaded") in kv
    assert not any(b == "b8" for b, *_ in kv)


def test_rerun_resumes_without_loading_twice(spark, scratch):
    te, ae = _exports(spark, BATCHES[:3])
    L.load_batches(spark, te, ae, scratch)
    before = L.catalog_table(spark, scratch, L.TRACKS).count()
    report = L.load_batches(spark, te, ae, scratch)
    assert report.count() == 3
    assert L.catalog_table(spark, scratch, L.TRACKS).count() == before
    te2, ae2 = _exports(spark, BATCHES)
    report = {r["batch_id"]: r["status"] for r in L.load_batches(spark, te2, ae2, scratch).collect()}
    assert report["b5"] == "loaded" and report["b3"] == "rejected"
    ids = [r["id"] for r in L.catalog_table(spark, scratch, L.TRACKS).collect()]
    assert len(ids) == len(set(ids))


def test_only_repeated_or_loaded_ids_are_compared_between_batches(spark, scratch):
    te, ae = _exports(spark, BATCHES[:1])
    L.load_batches(spark, te, ae, f"{scratch}/catalog")
    te, ae = _exports(spark, BATCHES)
    L.load_batches(spark, te, ae, f"{scratch}/catalog")
    rows = [
        tuple(r) for path in glob.glob(f"{scratch}/catalog/staging/*/members")
        for r in spark.read.parquet(path).select("tbl", "id", "batch_id", "rows", "preloaded").collect()
    ]
    assert sorted(rows) == [
        ("artists", "p1", "b7", 1, True),
        ("tracks", "w1", "b6", 1, False), ("tracks", "w1", "b7", 1, False), ("tracks", "w1", "b8", 1, False),
        ("tracks", "x1", "b3", 1, True),
        ("tracks", "y1", "b4", 2, False),
        ("tracks", "z1", "b5", 1, False), ("tracks", "z1", "b6", 1, False),
    ]
    kv = [tuple(r) for r in L.key_violations(spark, f"{scratch}/catalog").collect()]
    assert sorted(kv, key=str) == sorted([
        ("b3", "tracks", "x1", "already_loaded"), ("b4", "tracks", "y1", "duplicate_id"),
        ("b4", "tracks", None, "null_id"), ("b6", "tracks", "z1", "already_loaded"),
        ("b7", "artists", "p1", "already_loaded"),
    ], key=str)


def test_conversion_rules(spark):
    df = spark.createDataFrame(
        [(" 42 ", "+7", "2147483648", "1e3", "NaN", "-Infinity", "TRUE", "n", "maybe", "2001-01-01 ")],
        "a string, b string, c string, d string, e string, f string, g string, h string, i string, j string",
    )
    from tracklake.functions.conversion import convert
    r = df.select(
        convert(F.col("a"), "int")[0], convert(F.col("b"), "int")[0], convert(F.col("c"), "int")[1],
        convert(F.col("d"), "double")[0], convert(F.col("e"), "double")[1], convert(F.col("f"), "double")[0],
        convert(F.col("g"), "boolean")[0], convert(F.col("h"), "boolean")[0], convert(F.col("i"), "boolean")[1],
        convert(F.col("j"), "varchar(10)")[1],
    ).first()
    assert list(r) == [42, 7, False, 1000.0, True, float("-inf"), True, False, False, False]
