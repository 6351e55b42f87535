"""The catalog reports over the loaded ``tracks`` and ``artists`` tables.

Credits are read from the published ``id_artists`` text by a split, not a JSON parse:
brackets are deleted, the text is split at commas and double quotes are trimmed from both
ends of each piece; repeats are kept. A credit matches the artist whose id equals it.

Joins follow one shape: credits are narrowed to ``(track_id, artist_id)`` before they meet
the artists (narrowed to ``(id, followers)``), sums are taken per track id, and only the
per-track totals are joined back to the wide track rows. Popular artists are hot join keys;
adaptive execution splits their skewed partitions, or broadcasts the artist side when its
measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklake.functions.parsing import id_text_pieces, trim_quotes
from tracklake.schemas import TRACK_COLUMNS

VIEW_NAMES = ("track_followers", "tracks_with_followers", "most_energetic_per_year")


def catalog_credits(tracks: DataFrame) -> DataFrame:
    """One row per credit piece of each loaded track: ``(track_id, artist_id)``, repeats kept.

    The pieces are exploded first and trimmed one by one, which keeps the trim in generated
    code (``split_id_text`` gives the same credits as an array).
    """
    return tracks.select(
        F.col("id").alias("track_id"), F.explode(id_text_pieces(F.col("id_artists"))).alias("piece")
    ).select("track_id", trim_quotes(F.col("piece")).alias("artist_id"))


def matched_credits(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Credits joined to the loaded artist they name: track_id, artist_id, followers."""
    a = artists.select(F.col("id").alias("artist_id"), "followers")
    return catalog_credits(tracks).join(a, "artist_id").select("track_id", "artist_id", "followers")


def _follower_totals(tracks: DataFrame, artists: DataFrame, positive_only: bool) -> DataFrame:
    a = artists.select(F.col("id").alias("artist_id"), "followers")
    if positive_only:
        a = a.filter(F.col("followers") > 0)
    return (
        catalog_credits(tracks).join(a, "artist_id")
        .groupBy("track_id").agg(F.sum("followers").alias("total_followers"))
    )


def track_followers(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Each track with at least one matched credit and the sum of its artists' followers.

    An artist listed twice counts twice; NULL followers are ignored (the total is NULL when
    all are NULL); zero and negative followers count.
    """
    totals = _follower_totals(tracks, artists, positive_only=False)
    return tracks.select("id", "name", "popularity", "energy", "danceability").join(
        totals, F.col("id") == F.col("track_id")
    ).select("id", "name", "popularity", "energy", "danceability", "total_followers")


def tracks_with_followers(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Full rows of tracks crediting at least one artist with positive followers.

    Only credits of artists with followers above zero count, in the filter and in the sum.
    """
    totals = _follower_totals(tracks, artists, positive_only=True)
    return tracks.join(totals, F.col("id") == F.col("track_id")).select(
        *TRACK_COLUMNS, "total_followers"
    )


def max_energy_by_year(tracks: DataFrame) -> DataFrame:
    """Largest energy per release year (NULL year is its own group; NaN is the largest)."""
    return tracks.groupBy("release_year").agg(F.max("energy").alias("max_energy"))


def most_energetic_per_year(tracks: DataFrame) -> DataFrame:
    """Tracks whose energy equals the largest of their release year, all ties kept.

    NULL years and energies never qualify; NaN is the largest energy and ties with itself.
    Written as ``rank() == 1`` per year, which Spark plans with a partial group limit before
    the shuffle: each map task forwards only its own top-energy rows per year, so even a year
    holding a large share of all tracks shuffles only its tied candidates. Rows are ordered
    by release year.
    """
    by_year = Window.partitionBy("release_year").orderBy(F.col("energy").desc())
    return (
        tracks.filter(F.col("release_year").isNotNull() & F.col("energy").isNotNull())
        .withColumn("_rank", F.rank().over(by_year))
        .filter(F.col("_rank") == 1)
        .select(*TRACK_COLUMNS)
        .orderBy(F.col("release_year").asc())
    )


def orphan_catalog_credits(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Credit values naming no loaded artist (empty pieces included), with usage counts."""
    known = artists.select(F.col("id").alias("artist_id"))
    return (
        catalog_credits(tracks).join(known, "artist_id", "left_anti")
        .groupBy("artist_id").agg(
            F.count_distinct("track_id").alias("tracks"), F.count(F.lit(1)).alias("credits")
        )
    )


def register_views(spark: SparkSession, tracks: DataFrame, artists: DataFrame) -> None:
    """Make the catalog tables and the three catalog reports queryable by name.

    ``tracks`` and ``artists`` name the loaded tables; the reports are views over them.
    """
    tracks.createOrReplaceTempView("tracks")
    artists.createOrReplaceTempView("artists")
    track_followers(tracks, artists).createOrReplaceTempView("track_followers")
    tracks_with_followers(tracks, artists).createOrReplaceTempView("tracks_with_followers")
    most_energetic_per_year(tracks).createOrReplaceTempView("most_energetic_per_year")
