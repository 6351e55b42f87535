"""What each day's deliveries change in the catalog.

The catalog at the end of a day has the newest clean version of every track, and the newest
version of every artist that one of those tracks credits. A copy that applies the changes of all
days in order holds the same rows as the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tracklake.operators import cleaning as C
from tracklake.operators.publish import ARTISTS, TRACKS
from tracklake.operators.sketches import utc_day
from tracklake.schemas import ARTIST_RAW_COLUMNS, DELIVERY_COLUMNS, TRACK_COLUMNS

ADDED, CHANGED, REMOVED = "added", "changed", "removed"


def _days() -> WindowSpec:
    """Days of one id in order. An id has one row for each day, however often it is delivered."""
    return Window.partitionBy("id").orderBy("day")


def _day_ends(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``id, day, values``: the newest row of every id and day on which it arrived."""
    payload = [c for c in columns if c != "id"]
    newest = F.max(F.struct("received_at", "source_file", *payload)).alias("newest")
    days = rows.where("id IS NOT NULL").groupBy("id", utc_day("received_at").alias("day")).agg(newest)
    return days.select("id", "day", F.struct(*[f"newest.{c}" for c in payload]).alias("values"))


def _change(before: Column, now: Column) -> Column:
    """How a row differs from the one of the day before, or NULL; NULL equals only NULL."""
    return (
        F.when(before.isNull() & now.isNotNull(), ADDED)
        .when(before.isNotNull() & now.isNull(), REMOVED)
        .when(~before.eqNullSafe(now), CHANGED)
    )


def track_changes(raw_tracks: DataFrame) -> DataFrame:
    """``day, id, change, values, credited_before``: tracks added or changed on each day.

    ``credited_before`` has the artists that the track credited until then.
    """
    days = _day_ends(C.clean_tracks(raw_tracks, keep=DELIVERY_COLUMNS), TRACK_COLUMNS)
    before = days.withColumn("before", F.lag("values").over(_days()))
    return before.withColumn("change", _change(F.col("before"), F.col("values"))).where("change IS NOT NULL").select(
        "day", "id", "change", "values", F.coalesce("before.id_artists", F.array().cast("array<string>")).alias("credited_before")
    )


def artist_changes(tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """``day, id, change, values``: artists added, changed or removed on each day.

    ``tracks`` are ``track_changes``. They tell how many tracks begin or cease to credit an artist
    on a day; the artist is in the catalog while the sum is above zero.
    """
    now = F.col("values.id_artists")
    turns = F.array(
        F.struct(F.array_except(now, "credited_before").alias("ids"), F.lit(1).alias("step")),
        F.struct(F.array_except("credited_before", now).alias("ids"), F.lit(-1).alias("step")),
    )
    credits = tracks.select("day", F.inline(turns)).select("day", "step", F.explode("ids").alias("id")).where("id IS NOT NULL")
    credits = credits.groupBy("id", "day").agg(F.sum("step").alias("step"))
    days = _day_ends(raw_artists, ARTIST_RAW_COLUMNS).join(credits, ["id", "day"], "full")
    known = days.select("id", "day", F.last("values", ignorenulls=True).over(_days()).alias("values"), F.sum("step").over(_days()).alias("tracks"))
    held = known.select("id", "day", F.when(F.col("tracks") > 0, F.col("values")).alias("values"))
    before = held.withColumn("before", F.lag("values").over(_days()))
    return before.withColumn("change", _change(F.col("before"), F.col("values"))).where("change IS NOT NULL").select("day", "id", "change", "values")


def publish_daily_changes(spark: SparkSession, raw_tracks: DataFrame, raw_artists: DataFrame, out: str) -> DataFrame:
    """Write every day's changes under ``out``; returns ``day, dataset, id, change``.

    ``tracks`` and ``artists`` hold the added and changed rows with their values, ``removed`` the
    ids of removed ones, each in one folder for each day. A rerun replaces all of them.
    """
    out = out.rstrip("/")

    def written(rows: DataFrame, name: str, *partitions: str) -> DataFrame:
        # Balanced by day, so that small days make few files and large ones fill several tasks.
        dealt = rows.hint("rebalance", *partitions) if partitions else rows
        dealt.write.mode("overwrite").partitionBy(*partitions).parquet(f"{out}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    tracks = written(track_changes(raw_tracks), f"_staged/{TRACKS}")
    changes = {TRACKS: tracks, ARTISTS: written(artist_changes(tracks, raw_artists), f"_staged/{ARTISTS}")}
    for name, rows in changes.items():
        written(rows.where(F.col("change") != REMOVED).select("day", "change", "id", "values.*"), name, "day")
    listed = [rows.select("day", F.lit(name).alias("dataset"), "id", "change") for name, rows in changes.items()]
    every = listed[0].unionByName(listed[1])
    written(every.where(F.col("change") == REMOVED).drop("change"), REMOVED, "day")
    return every
