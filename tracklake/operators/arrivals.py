"""Followers of credited artists as they were known when a track arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.functions.conversion import to_double
from tracklake.operators import cleaning as C
from tracklake.schemas import DELIVERY_COLUMNS, TRACK_RAW_COLUMNS
from tracklake.session import work_root

MICROS_PER_HOUR = 3_600_000_000


def records_as_of(asked: DataFrame, records: DataFrame) -> DataFrame:
    """``id, at, record``: for each id and time of ``asked`` the newest record that is not later.

    ``asked`` has ``id, at`` and may repeat them; ``records`` has ``id, at, record``. Of several
    records with one id and time the greatest counts. Times without any record yet are left out,
    and so are NULL ids and times.

    Each hour of an id is walked by itself, and the record it starts with is looked up in one row
    for each id and hour. So an id that is asked for very often does not fill one task, and no
    time is paired with more than one record. The times are dealt out by id and hour once, for
    both the hours and the walk.
    """
    no_record = F.lit(None).cast(records.schema["record"].dataType)
    times = asked.select("id", "at", no_record.alias("record"), F.lit(True).alias("asked")).unionByName(
        records.select("id", "at", "record", F.lit(False).alias("asked"))
    ).where("id IS NOT NULL AND at IS NOT NULL").groupBy("id", "at").agg(F.max("record").alias("record"), F.max("asked").alias("asked"))
    times = times.withColumn("hour", F.floor(F.unix_micros("at") / MICROS_PER_HOUR)).repartition("id", "hour")

    newest = F.max_by("record", F.when(F.col("record").isNotNull(), F.col("at")))
    hours = times.groupBy("id", "hour").agg(newest.alias("record"), F.max("asked").alias("asked"))
    earlier = Window.partitionBy("id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = hours.withColumn("start", F.last("record", ignorenulls=True).over(earlier)).where(
        "asked AND start IS NOT NULL"
    ).select("id", "hour", "start")
    so_far = F.last("record", ignorenulls=True).over(Window.partitionBy("id", "hour").orderBy("at"))
    known = times.withColumn("so_far", so_far).join(starts, ["id", "hour"], "left").withColumn(
        "record", F.coalesce("so_far", "start")
    )
    return known.where("asked AND record IS NOT NULL").select("id", "at", "record")


def followers_at_arrival(raw_tracks: DataFrame, raw_artists: DataFrame) -> DataFrame:
    """``id, source_file, received_at, popularity, known_artists, total_followers`` for every clean
    track row, using only artist rows that had arrived by then.

    Rows that are identical in every column count once. An artist's newest row counts, of several
    with one arrival time that with the greatest ``source_file``. ``known_artists`` counts the
    credited artists that have one. ``total_followers`` adds up their followers, for repeated
    credits again; followers that are no number are left out, and it is NULL if none is left.
    """
    # The time goes in as a number, since JSON text would cut it to milliseconds.
    identity = F.unhex(F.md5(F.to_json(F.struct(*TRACK_RAW_COLUMNS, "source_file", F.unix_micros("received_at").alias("received_at")))))
    rows = C.clean_tracks(raw_tracks.withColumn("row", identity), keep=["row", *DELIVERY_COLUMNS]).select(
        "row", "id", *DELIVERY_COLUMNS, "popularity", "id_artists"
    ).dropDuplicates(["row"])
    # Read four times below, so the raw text is parsed once for all of them. From here on a short
    # number tells the rows apart; it is stored with them, so it is the same in each reading.
    work_root(raw_tracks.sparkSession)
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    credits = rows.select(
        "row", F.col("received_at").alias("at"), "id_artists", F.explode(F.array_distinct("id_artists")).alias("artist_id")
    ).where("artist_id IS NOT NULL").select(
        "row", "at", F.col("artist_id").alias("id"),
        (F.size("id_artists") - F.size(F.array_remove("id_artists", F.col("artist_id")))).alias("times"),
    )
    followers, _ = to_double(F.col("followers"))
    records = raw_artists.where("id IS NOT NULL").select(
        "id", F.col("received_at").alias("at"), F.struct("source_file", followers.alias("followers")).alias("record")
    )
    totals = credits.join(records_as_of(credits, records), ["id", "at"]).groupBy("row").agg(
        F.count(F.lit(1)).alias("known_artists"), F.sum(F.col("times") * F.col("record.followers")).alias("total_followers")
    )
    return rows.join(totals, "row", "left").select(
        "id", *DELIVERY_COLUMNS, "popularity", F.coalesce("known_artists", F.lit(0)).alias("known_artists"), "total_followers"
    )
