"""Deduplication of repeated deliveries and the keyed track catalog built from them.

"Latest" means the largest ``received_at``, ties going to the largest ``source_file`` in
binary order. Picking it is written as ``max(struct(received_at, source_file, row))`` per
id: a hash aggregate whose partial step runs before the shuffle, so an id delivered very
many times costs one partial row per map task, never a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.functions.conversion import to_double
from tracklake.operators import cleaning as C
from tracklake.schemas import ARTIST_RAW_COLUMNS, DELIVERY_COLUMNS, TRACK_COLUMNS, TRACK_RAW_COLUMNS


def latest_per_id(rows: DataFrame, columns: list[str]) -> DataFrame:
    """For each non-NULL id, the latest row; returns ``columns`` then the delivery columns."""
    payload = [c for c in columns if c != "id"]
    newest = F.max(F.struct("received_at", "source_file", *payload)).alias("v")
    return (
        rows.filter(F.col("id").isNotNull()).groupBy("id").agg(newest)
        .select(*[F.col("id") if c == "id" else F.col(f"v.{c}").alias(c) for c in columns],
                F.col("v.source_file").alias("source_file"), F.col("v.received_at").alias("received_at"))
    )


def latest_track_versions(raw_tracks: DataFrame) -> DataFrame:
    return latest_per_id(raw_tracks, TRACK_RAW_COLUMNS)


def latest_artist_versions(raw_artists: DataFrame) -> DataFrame:
    return latest_per_id(raw_artists, ARTIST_RAW_COLUMNS)


def duplicate_delivery_report(raw_tracks: DataFrame) -> DataFrame:
    """Ids delivered more than once: rows, distinct versions (over the 20 CSV columns), first/last arrival."""
    version = F.struct(*[c for c in TRACK_RAW_COLUMNS if c != "id"])
    return (
        raw_tracks.filter(F.col("id").isNotNull()).groupBy("id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(version).alias("versions"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("rows") > 1)
    )


def latest_track_followers(raw_tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """Follower totals per track over the latest delivered version of each track and artist.

    Tracks whose latest version fails cleaning are absent; credits are the parsed list's
    elements, repeats kept; followers are read as numbers (NULL when not numeric).
    """
    tracks = C.with_cleaning_outcome(latest_track_versions(raw_tracks)).filter(F.col("_reason").isNull())
    credits = tracks.select(F.col("id").alias("track_id"), F.explode("_ids").alias("artist_id"))
    followers, _ = to_double(F.col("followers"))
    artists = latest_artist_versions(raw_artists).select(
        F.col("id").alias("artist_id"), followers.alias("followers")
    )
    return (
        credits.join(artists, "artist_id")
        .groupBy(F.col("track_id").alias("id")).agg(F.sum("followers").alias("total_followers"))
    )


def upsert_tracks(current: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Merge raw track deliveries into the keyed catalog ``current`` (clean form + delivery columns).

    Only rows with an id that pass cleaning take part; for each id the entry is the newest
    passing version, so failing rows leave an earlier entry in place, a late row never
    replaces a newer entry, and merging the same rows again changes nothing.
    """
    incoming = C.clean_tracks(deliveries.filter(F.col("id").isNotNull()), keep=DELIVERY_COLUMNS)
    merged = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    return latest_per_id(merged, TRACK_COLUMNS)


def artist_follower_changes(raw_artists: DataFrame) -> DataFrame:
    """Artists whose followers text differs between their earliest and latest delivery.

    Earliest is the smallest ``received_at`` and latest the largest, ties going to the
    largest ``source_file`` for both; both picks are partial aggregates per id.
    """
    micros = F.unix_micros("received_at")
    first = F.max(F.struct((-micros).alias("t"), F.col("source_file"), F.col("followers"))).alias("first")
    last = F.max(F.struct(micros.alias("t"), F.col("source_file"), F.col("followers"))).alias("last")
    per_id = raw_artists.filter(F.col("id").isNotNull()).groupBy("id").agg(
        first, last, F.count(F.lit(1)).alias("deliveries")
    )
    first_value, _ = to_double(F.col("first.followers"))
    last_value, _ = to_double(F.col("last.followers"))
    return per_id.filter(~F.col("first.followers").eqNullSafe(F.col("last.followers"))).select(
        F.col("id").alias("artist_id"),
        first_value.alias("first_followers"),
        last_value.alias("last_followers"),
        "deliveries",
    )
