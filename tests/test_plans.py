"""Physical-plan properties that matter at scale, read from ``explain``."""

import contextlib
import io
import os

import pytest

from tracklake.plans import catalog, cleaning, network, reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


JOBS = {
    "clean_tracks": cleaning.clean_tracks,
    "kept_artists": cleaning.kept_artists,
    "published_tracks": cleaning.published_tracks,
    "load_blockers": cleaning.load_blockers,
    "track_followers": catalog.track_followers,
    "tracks_with_followers": catalog.tracks_with_followers,
    "most_energetic_per_year": catalog.most_energetic_per_year,
    "orphan_catalog_credits": catalog.orphan_catalog_credits,
    "artist_credit_counts": reports.artist_credit_counts,
    "artist_collaboration_pairs": reports.artist_collaboration_pairs,
    "energy_rank_within_year": reports.energy_rank_within_year,
    "top_followed_tracks_per_year": reports.top_followed_tracks_per_year,
    "latest_track_versions": reports.latest_track_versions,
    "latest_track_followers": reports.latest_track_followers,
    "duplicate_delivery_report": reports.duplicate_delivery_report,
    "approx_top_credited_artists": network.approx_top_credited_artists,
}


@pytest.fixture(scope="module")
def plans(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    return {name: _plan(job(spark, base)) for name, job in JOBS.items()}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_products_or_row_udfs(plans, name):
    plan = plans[name]
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert op not in plan, f"{name} plans {op}"


def test_cleaning_runs_without_a_shuffle(plans):
    assert "Exchange" not in plans["clean_tracks"]
    assert "Exchange" not in plans["published_tracks"]


def test_scans_read_only_needed_columns(plans):
    kept = plans["kept_artists"]
    track_scan = [line for line in kept.splitlines() if line.startswith("ReadSchema") and "id_artists" in line]
    assert track_scan and all("energy" not in line and "tempo" not in line for line in track_scan)


def test_per_year_top_rows_limit_before_the_shuffle(plans):
    for name in ("most_energetic_per_year", "top_followed_tracks_per_year"):
        assert "WindowGroupLimit" in plans[name], name
