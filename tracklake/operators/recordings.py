"""Recordings that the catalog holds under several track ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.conversion import to_double
from tracklake.functions.parsing import WHITESPACE_CLASS, strip_whitespace

# Milliseconds by which the durations of one recording may differ.
TOLERANCE_MS = 2000


def comparable_name(name: Column) -> Column:
    """The name in lower case, without outer white space and with single spaces inside."""
    return F.lower(F.regexp_replace(strip_whitespace(name), f"{WHITESPACE_CLASS}+", " "))


def duplicate_recordings(tracks: DataFrame, tolerance_ms: int = TOLERANCE_MS) -> DataFrame:
    """``id, recording_id, copies`` for every track that shares its recording with another one.

    ``tracks`` are clean, one row for each id, with ``id, name, id_artists, duration_ms``. Two
    tracks match if their names compare equal, they credit the same set of artists (at least
    one), and their durations are finite numbers at most ``tolerance_ms`` apart. A recording is
    all tracks that matches connect, and its id the smallest of theirs.

    Within one name and set of artists, a recording is a run of durations without a wide gap.
    Tracks are counted by duration first. A title that one artist used very often is then only
    as many rows as there are different durations.
    """
    duration, _ = to_double(F.col("duration_ms"))
    keyed = tracks.select(
        "id", comparable_name(F.col("name")).alias("title"), F.sort_array(F.array_distinct("id_artists")).alias("credited"),
        duration.alias("duration"),
    ).where("size(credited) > 0 AND NOT isnan(duration) AND abs(duration) < double('Infinity')")

    group = ["title", "credited"]
    counted = keyed.groupBy(*group, "duration").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
    ordered = Window.partitionBy(*group).orderBy("duration")
    gap = F.col("duration") - F.lag("duration").over(ordered) > tolerance_ms
    runs = counted.withColumn("gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("run", F.sum("gap").over(ordered))
    whole = Window.partitionBy(*group, "run")
    recordings = runs.select(
        *group, "duration", F.min("first_id").over(whole).alias("recording_id"), F.sum("n").over(whole).alias("copies")
    ).where("copies > 1")
    return keyed.join(recordings, [*group, "duration"]).select("id", "recording_id", "copies")
