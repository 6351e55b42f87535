from helpers import raw_artists_df, raw_tracks_df
from edge_rows import (
    ARTIST_HEADER, ARTIST_ROWS, EXPECTED, MOST_ENERGETIC, TRACK_HEADER, TRACK_ROWS,
)
from pyspark.sql import functions as F

from tracklake.operators import analytics as A
from tracklake.operators import cleaning as C
from tracklake.operators import loading as L
from tracklake.operators import views as V


def _catalog(spark):
    raw_t = raw_tracks_df(spark, TRACK_ROWS, TRACK_HEADER)
    raw_a = raw_artists_df(spark, ARTIST_ROWS, ARTIST_HEADER)
    clean = C.clean_tracks(raw_t)
    kept = C.kept_artists(raw_a, clean)
    tracks = L.to_catalog_types(C.published_form(clean), L.TRACKS)
    artists = L.to_catalog_types(kept, L.ARTISTS)
    return raw_t, raw_a, clean, kept, tracks, artists


def test_clean_tracks_keeps_and_derives(spark):
    _, _, clean, _, _, _ = _catalog(spark)
    rows = {r["id"]: r for r in clean.collect()}
    assert set(rows) == set(EXPECTED)
    for tid, (parts, band, _, _) in EXPECTED.items():
        r = rows[tid]
        assert (r["release_year"], r["release_month"], r["release_day"]) == parts, tid
        assert r["danceability"] == band, tid
    assert rows["t02"]["name"] == ' "Duo", live\nside B '
    assert rows["t07"]["id_artists"] == ["a1", "a1"]
    assert rows["t08"]["id_artists"] == []


def test_rejects_report_first_failing_rule(spark):
    raw_t = raw_tracks_df(spark, TRACK_ROWS, TRACK_HEADER).withColumn(
        "source_file", F.lit("incoming/tracks/2026-01-01/tracks-x.csv")
    ).withColumn("received_at", F.current_timestamp())
    got = {r["id"]: r["reason"] for r in C.cleaning_rejects(raw_t).collect()}
    assert got == {
        "t11": "blank_name", "t12": "blank_name", "t13": "short_duration",
        "t14": "short_duration", "t15": "bad_id_list", "t16": "bad_id_list", "t17": "bad_id_list",
    }


def test_whitespace_rules(spark):
    # Invented names made only of Unicode spaces; the zero-width space is not white space.
    names = [" ", "　", "﻿", "​", " x "]
    raw = raw_tracks_df(spark, [[f"w{i}", n, "['a1']", "200000"] for i, n in enumerate(names)],
                        ["id", "name", "id_artists", "duration_ms"])
    kept = {r["id"]: r["name"] for r in C.clean_tracks(raw).collect()}
    assert kept == {"w3": "​", "w4": " x "}


def test_kept_artists(spark):
    _, _, _, kept, _, _ = _catalog(spark)
    assert sorted(r["id"] for r in kept.collect()) == ["a1", "a2", "a3", "a4", "a7"]


def test_track_followers_totals(spark):
    *_, tracks, artists = _catalog(spark)
    got = {r["id"]: r["total_followers"] for r in V.track_followers(tracks, artists).collect()}
    want = {t: (None if e[2] == "NULL" else e[2]) for t, e in EXPECTED.items() if e[2] is not None}
    assert got == want


def test_tracks_with_followers_totals(spark):
    *_, tracks, artists = _catalog(spark)
    got = {r["id"]: r["total_followers"] for r in V.tracks_with_followers(tracks, artists).collect()}
    assert got == {t: e[3] for t, e in EXPECTED.items() if e[3] is not None}
    q2 = {r["id"] for r in V.track_followers(tracks, artists).collect()}
    assert set(got) <= q2


def test_most_energetic_per_year_keeps_ties_in_order(spark):
    *_, tracks, _ = _catalog(spark)
    rows = V.most_energetic_per_year(tracks).collect()
    assert {r["id"] for r in rows} == MOST_ENERGETIC
    years = [r["release_year"] for r in rows]
    assert years == sorted(years)


def test_published_form_encodes_lists(spark):
    _, _, clean, _, _, _ = _catalog(spark)
    pub = {r["id"]: r for r in C.published_form(clean).collect()}
    assert pub["t02"]["id_artists"] == '["a1","a2"]'
    assert pub["t08"]["id_artists"] == "[]"
    assert pub["t01"]["artists"] == "\"['A']\""
    assert pub["t10"]["release_year"] is None


def test_split_credits_match_parsed_credits(spark):
    *_, tracks, artists = _catalog(spark)
    matched = V.matched_credits(tracks, artists)
    assert matched.filter(F.col("track_id") == "t07").count() == 2
    orphans = {r["artist_id"]: (r["tracks"], r["credits"]) for r in V.orphan_catalog_credits(tracks, artists).collect()}
    assert orphans == {"zz": (1, 1), "": (1, 1)}


def test_energy_rank_and_summary(spark):
    *_, tracks, _ = _catalog(spark)
    ranks = {r["id"]: r["pct_rank"] for r in A.energy_rank_within_year(tracks).collect()}
    assert ranks["t01"] == 0.5 and ranks["t02"] == 0.5 and ranks["t03"] == 0.0
    summary = {r["release_year"]: r for r in A.yearly_catalog_summary(tracks).collect()}
    assert summary[1999]["tracks"] == 3 and summary[None]["tracks"] == 1
    assert summary[2002]["avg_energy"] is None


def test_json_text_matches_standard_encoding(spark):
    import json

    from tracklake.functions.parsing import json_text
    # Invented artist-list texts with quotes, backslashes and control characters.
    texts = ["['A', \"B's\"]", "a\u001fb", "q\"b\\", "t\tn\nr", "é \u007f", "lit\\u001F", "\\\u001f\u001e",
             "line\u2028sep\u2029par\u0085nel"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(json_text(F.col("s"))).collect()]
    assert got == [json.dumps(t, ensure_ascii=False) for t in texts]


def test_split_id_text_is_a_text_split(spark):
    from tracklake.functions.parsing import split_id_text
    texts = ['["a","b"]', "[]", None, '["a", "b"]', '["a","a"]']
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(split_id_text(F.col("s"))).collect()]
    assert got == [["a", "b"], [""], None, ["a", ' "b'], ["a", "a"]]
