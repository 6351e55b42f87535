import math
import os

import duckdb
import pytest

from tracklake.plans import sql_statements as R
from tracklake.plans import cleaning, reports, streaming

JOBS = {
    "cleaning_rejects": cleaning.cleaning_rejects,
    "credited_artist_ids": cleaning.credited_artist_ids,
    "track_credits": cleaning.track_credits,
    "kept_artists": cleaning.kept_artists,
    "credits_per_track_histogram": reports.credits_per_track_histogram,
    "artist_credit_counts": reports.artist_credit_counts,
    "uncredited_artists": reports.uncredited_artists,
    "top_artists_by_tracks": reports.top_artists_by_tracks,
    "track_counts_by_artist_and_year": reports.track_counts_by_artist_and_year,
    "artist_release_span": reports.artist_release_span,
    "release_date_profile": reports.release_date_profile,
    "latest_track_versions": reports.latest_track_versions,
    "latest_artist_versions": reports.latest_artist_versions,
    "duplicate_delivery_report": reports.duplicate_delivery_report,
    "streaming_delivery_counts": streaming.streaming_delivery_counts,
    "artist_follower_changes": reports.artist_follower_changes,
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", R.QUERIES_WITH_SQL)
def test_job_matches_its_sql(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("track_rows", "artist_rows"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(R.statement(name)).fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in JOBS[name](spark, base).collect()), key=_key)
    assert got == want
