"""Genres of artists, read from their list text, and their shares of the tracks of each decade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A name in single or double quotes, in which a backslash keeps the next character.
QUOTED = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""
# A list whose names are all replaced by two quotes. No other two quotes can remain in a text.
SKELETON = r"^\s*\[\s*(''(\s*,\s*'')*+)?+\s*\]\s*\z"


def quoted_list(text: Column) -> Column:
    """The names of a bracketed list such as ``['a', "b's", 'it\\'s']``, in order and with repeats.

    NULL and any text that is not exactly such a list give NULL.
    """
    names = F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s){QUOTED}"), F.lit(0)),
        lambda q: F.regexp_replace(F.substring(q, F.lit(2), F.length(q) - 2), r"(?s)\\(.)", "$1"),
    )
    return F.when(F.regexp_replace(text, f"(?s){QUOTED}", "''").rlike(SKELETON), names)


def quoted_names(text: Column) -> Column:
    """The distinct names of such a list; an empty array for any other text."""
    return F.coalesce(F.array_distinct(quoted_list(text)), F.array().cast("array<string>"))


def genre_shares_by_decade(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """``genre, decade, tracks, artists, share`` for every genre and decade with a track.

    ``tracks`` are clean, one row for each id; those without a release year are left out.
    ``artists`` has one row for each id. A track has the genres of all artists it credits and
    counts once for each. ``artists`` counts those that have the genre and are credited on such
    tracks. ``share`` is the part of all tracks of the decade, which may have no genre at all.
    """
    dated = tracks.where("release_year IS NOT NULL").select(
        F.col("id").alias("track_id"), (F.col("release_year") - F.col("release_year") % 10).alias("decade"), "id_artists"
    )
    known = artists.select(F.col("id").alias("artist_id"), quoted_names(F.col("genres")).alias("genres")).where("size(genres) > 0")
    credits = dated.select("track_id", "decade", F.explode(F.array_distinct("id_artists")).alias("artist_id")).join(known, "artist_id")
    # One short array for each track, as credits are few.
    of_track = credits.groupBy("track_id", "decade").agg(F.array_distinct(F.flatten(F.collect_list("genres"))).alias("genres"))
    by_tracks = of_track.select("decade", F.explode("genres").alias("genre")).groupBy("genre", "decade").agg(F.count(F.lit(1)).alias("tracks"))
    # An artist's genres come along with its id, so an artist of very many tracks stays one row.
    of_artist = credits.groupBy("artist_id", "decade").agg(F.first("genres").alias("genres"))
    by_artists = of_artist.select("decade", F.explode("genres").alias("genre")).groupBy("genre", "decade").agg(F.count(F.lit(1)).alias("artists"))
    all_tracks = dated.groupBy("decade").agg(F.count(F.lit(1)).alias("all_tracks"))
    return by_tracks.join(by_artists, ["genre", "decade"]).join(all_tracks, "decade").select(
        "genre", "decade", "tracks", "artists", (F.col("tracks") / F.col("all_tracks")).alias("share")
    )
