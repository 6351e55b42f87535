"""What was known about each artist, and from when until when it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.schemas import ARTIST_RAW_COLUMNS

VALUES = sorted(set(ARTIST_RAW_COLUMNS) - {"id"})


def artist_history(raw_artists: DataFrame) -> DataFrame:
    """``artist_id, version, followers, genres, name, popularity, valid_from, valid_to``: one row
    for each period in which an artist's values stayed the same.

    Rows without an id are ignored. Of several rows of one id and arrival time, the one with the
    greatest ``source_file`` counts. A version begins with the first row and with every row that
    differs from the one before; NULL equals only NULL. It ends where the next begins, and the
    current one has no end. Rows are ordered by arrival time, so late ones take their place.

    Each day of an artist is compared and numbered by itself. What came before and what comes
    after it is looked up in one row for each artist and day, so that an artist delivered very
    often does not fill one task.
    """
    rows = raw_artists.where("id IS NOT NULL").groupBy("id", "received_at").agg(
        F.max(F.struct("source_file", *VALUES)).alias("row")
    ).select("id", "received_at", F.to_date("received_at").alias("day"), F.struct(*[f"row.{v}" for v in VALUES]).alias("values"))

    days = Window.partitionBy("id").orderBy("day")
    last = rows.groupBy("id", "day").agg(F.max_by("values", "received_at").alias("values"))
    before_day = last.select("id", "day", F.lag("values").over(days).alias("before_day"))
    in_day = Window.partitionBy("id", "day").orderBy("received_at")
    before = F.coalesce(F.lag("values").over(in_day), F.col("before_day"))
    changes = rows.join(before_day, ["id", "day"]).withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("values").eqNullSafe(F.col("before"))
    ).select("id", "day", "received_at", "values")

    counted = changes.groupBy("id", "day").agg(F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"))
    around = counted.select(
        "id", "day", (F.sum("n").over(days) - F.col("n")).alias("earlier"), F.lead("first").over(days).alias("next_day")
    )
    return changes.join(around, ["id", "day"]).select(
        F.col("id").alias("artist_id"),
        (F.col("earlier") + F.row_number().over(in_day)).cast("int").alias("version"),
        *[F.col(f"values.{v}").alias(v) for v in VALUES],
        F.col("received_at").alias("valid_from"),
        F.coalesce(F.lead("received_at").over(in_day), F.col("next_day")).alias("valid_to"),
    )
