"""Results must not depend on the session time zone or on how data is partitioned."""

import os

from edge_rows import TRACK_HEADER, TRACK_ROWS
from helpers import raw_tracks_df

from tracklake.operators import cleaning as C
from tracklake.operators import sketches as S
from tracklake.plans import cleaning as PC
from tracklake.plans import reports
from tracklake.sources import delivered as D


def _rows(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_date_parts_and_days_ignore_session_time_zone(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    raw = raw_tracks_df(spark, TRACK_ROWS, TRACK_HEADER)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        parts_utc = _rows(C.clean_tracks(raw).select("id", "release_year", "release_month", "release_day"))
        days_utc = _rows(S.approx_distinct_tracks_per_day(D.raw_tracks(spark, base)))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        parts_la = _rows(C.clean_tracks(raw).select("id", "release_year", "release_month", "release_day"))
        days_la = _rows(S.approx_distinct_tracks_per_day(D.raw_tracks(spark, base)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert parts_utc == parts_la
    assert days_utc == days_la


def test_results_ignore_partition_count(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                _rows(PC.kept_artists(spark, base)),
                _rows(reports.artist_credit_counts(spark, base)),
                _rows(reports.latest_track_versions(spark, base)),
                _rows(reports.artist_collaboration_pairs(spark, base)),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_empty_input_keeps_full_schema(spark):
    raw = raw_tracks_df(spark, [], TRACK_HEADER)
    clean = C.clean_tracks(raw)
    assert clean.count() == 0
    assert [f.name for f in clean.schema] == C.TRACK_RAW_COLUMNS + ["release_year", "release_month", "release_day"]
    assert clean.schema["id_artists"].dataType.simpleString() == "array<string>"
