"""Records for credited artists that no delivery contains, built from the names on their tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators.genres import quoted_list
from tracklake.schemas import ARTIST_TYPED_SCHEMA


def missing_artist_names(clean: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """``artist_id, name, tracks, agreeing`` for each credited id without a row in ``raw_artists``.

    A track row names its artists if its ``artists`` text lists as many names as it has credited
    ids; the n-th name then belongs to the n-th id. ``name`` is the one that most tracks give, the
    smallest of several, and ``agreeing`` counts those tracks. ``tracks`` counts all that credit
    the artist. Tracks without an id are ignored, repeated ones count once.
    """
    listed = clean.where("id IS NOT NULL").select("id", "id_artists", quoted_list(F.col("artists")).alias("names"))
    names = F.when(F.size("names") == F.size("id_artists"), F.col("names")).otherwise(F.array().cast("array<string>"))
    credits = listed.select(F.col("id").alias("track_id"), F.inline(F.arrays_zip("id_artists", names)).alias("artist_id", "name"))
    known = raw_artists.select(F.col("id").alias("artist_id"))
    missing = credits.where("artist_id IS NOT NULL").join(known, "artist_id", "left_anti")

    tracks = missing.groupBy("artist_id").agg(F.count_distinct("track_id").alias("tracks"))
    given = missing.where("name IS NOT NULL").groupBy("artist_id", "name").agg(F.count_distinct("track_id").alias("agreeing"))
    best = given.groupBy("artist_id").agg(F.min(F.struct((-F.col("agreeing")).alias("order"), "name")).alias("best"))
    return tracks.join(best, "artist_id", "left").select(
        "artist_id", F.col("best.name").alias("name"), "tracks", F.coalesce(-F.col("best.order"), F.lit(0)).alias("agreeing")
    )


def restore_missing_artists(spark: SparkSession, clean: DataFrame, raw_artists: DataFrame, out: str) -> DataFrame:
    """Write a record for each missing artist to ``{out}/artists``, with the columns and types of the
    catalog's artists table and NULL for all that tracks don't tell.

    Returns ``missing_artist_names``, as kept in ``{out}/names``. A rerun replaces both folders.
    """
    out = out.rstrip("/")
    missing_artist_names(clean, raw_artists).write.mode("overwrite").parquet(f"{out}/names")
    found = spark.read.parquet(f"{out}/names")
    told = {"id": F.col("artist_id"), "name": F.col("name")}
    records = found.select(*[told.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ARTIST_TYPED_SCHEMA])
    records.write.mode("overwrite").parquet(f"{out}/artists")
    return found
