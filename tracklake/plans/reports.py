"""Report jobs over raw deliveries and the loaded catalog under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators import analytics as A
from tracklake.operators import arrivals
from tracklake.operators import daily_changes
from tracklake.operators import dedup as DD
from tracklake.operators import genres as G
from tracklake.operators import history as H
from tracklake.operators import missing_artists
from tracklake.operators import recordings as R
from tracklake.operators import views as V
from tracklake.plans import catalog as K
from tracklake.plans.cleaning import clean_tracks
from tracklake.session import source_key, work_dir
from tracklake.sources import delivered as D
from tracklake.streaming import commits


def artist_credit_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.artist_credit_counts(clean_tracks(spark, base), D.raw_artists(spark, base, False))


def uncredited_artists(spark: SparkSession, base: str) -> DataFrame:
    return A.uncredited_artists(clean_tracks(spark, base), D.raw_artists(spark, base, False))


def top_artists_by_tracks(spark: SparkSession, base: str) -> DataFrame:
    return A.top_artists_by_tracks(A.credit_counts(clean_tracks(spark, base)))


def artist_collaboration_pairs(spark: SparkSession, base: str) -> DataFrame:
    return A.collaboration_pairs(clean_tracks(spark, base))


def track_counts_by_artist_and_year(spark: SparkSession, base: str) -> DataFrame:
    return A.track_counts_by_artist_and_year(clean_tracks(spark, base))


def release_date_profile(spark: SparkSession, base: str) -> DataFrame:
    return A.release_date_profile(clean_tracks(spark, base))


def credits_per_track_histogram(spark: SparkSession, base: str) -> DataFrame:
    return A.credits_per_track_histogram(clean_tracks(spark, base))


def artist_release_span(spark: SparkSession, base: str) -> DataFrame:
    return A.artist_release_span(clean_tracks(spark, base))


def energy_rank_within_year(spark: SparkSession, base: str) -> DataFrame:
    return A.energy_rank_within_year(K.loaded_tracks(spark, base))


def yearly_catalog_summary(spark: SparkSession, base: str) -> DataFrame:
    return A.yearly_catalog_summary(K.loaded_tracks(spark, base))


def followers_by_band(spark: SparkSession, base: str) -> DataFrame:
    return A.followers_by_band(K.track_followers(spark, base))


def top_followed_tracks_per_year(spark: SparkSession, base: str) -> DataFrame:
    tracks, artists = K._loaded(spark, base)
    totals = V.track_followers(tracks, artists).select("id", "total_followers")
    return A.top_followed_tracks_per_year(tracks, totals)


def latest_track_versions(spark: SparkSession, base: str) -> DataFrame:
    return DD.latest_track_versions(D.raw_tracks(spark, base))


def latest_artist_versions(spark: SparkSession, base: str) -> DataFrame:
    return DD.latest_artist_versions(D.raw_artists(spark, base))


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    return DD.duplicate_delivery_report(D.raw_tracks(spark, base))


def latest_track_followers(spark: SparkSession, base: str) -> DataFrame:
    return DD.latest_track_followers(D.raw_tracks(spark, base), D.raw_artists(spark, base))


def artist_follower_changes(spark: SparkSession, base: str) -> DataFrame:
    return DD.artist_follower_changes(D.raw_artists(spark, base))


def upsert_catalog_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Merge all raw deliveries into the keyed track catalog kept for this input.

    The catalog's latest committed version is merged with the deliveries and committed as
    the next version; running the job again re-applies the same rows and changes nothing.
    """
    table = work_dir(spark, "track_catalog", source_key(base))
    deliveries = D.raw_tracks(spark, base)
    schema = DD.upsert_tracks(None, deliveries).schema
    versions = commits.committed_folders(spark, table)
    current = commits.read_latest(spark, table, schema) if versions else None
    next_version = versions[-1][0] + 1 if versions else 0
    commits.commit(DD.upsert_tracks(current, deliveries), table, next_version)
    return commits.read_latest(spark, table, schema)


def artist_history(spark: SparkSession, base: str) -> DataFrame:
    return H.artist_history(D.raw_artists(spark, base))


def duplicate_recordings(spark: SparkSession, base: str) -> DataFrame:
    """Tracks of the newest clean catalog that are one recording under several ids."""
    return R.duplicate_recordings(DD.upsert_tracks(None, D.raw_tracks(spark, base)))


def genre_shares_by_decade(spark: SparkSession, base: str) -> DataFrame:
    tracks = DD.upsert_tracks(None, D.raw_tracks(spark, base))
    return G.genre_shares_by_decade(tracks, DD.latest_artist_versions(D.raw_artists(spark, base)))


def followers_at_arrival(spark: SparkSession, base: str) -> DataFrame:
    return arrivals.followers_at_arrival(D.raw_tracks(spark, base), D.raw_artists(spark, base))


def restore_missing_artists(spark: SparkSession, base: str) -> DataFrame:
    """Write records for credited artists that were never delivered; report their names."""
    out = work_dir(spark, "restored_artists", source_key(base))
    return missing_artists.restore_missing_artists(spark, clean_tracks(spark, base), D.raw_artists(spark, base, False), out)


def daily_catalog_changes(spark: SparkSession, base: str) -> DataFrame:
    """Publish what each day's deliveries change in the catalog; list the changes."""
    out = work_dir(spark, "daily_changes", source_key(base))
    return daily_changes.publish_daily_changes(spark, D.raw_tracks(spark, base), D.raw_artists(spark, base), out)
