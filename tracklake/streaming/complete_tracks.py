"""Tracks held back until every artist they credit has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.operators import cleaning as C
from tracklake.streaming import commits
from tracklake.streaming.jobs import DELIVERY_SCHEMA_ARTISTS, DELIVERY_SCHEMA_TRACKS, delivery_stream, run_available

TRACK_ROW = (
    T.StructType().add("id", T.StringType()).add("received_at", T.TimestampType()).add("credits", T.ArrayType(T.StringType()))
)
ARRIVAL = T.StructType().add("artist_id", T.StringType()).add("arrived", T.TimestampType())
COMPLETE = T.StructType().add("id", T.StringType()).add("complete_at", T.TimestampType())


def _completed(rows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``id, complete_at`` of the track rows whose credited artists are all in ``arrivals``.

    ``arrivals`` may have several times for an artist; the earliest counts.
    """
    needed = rows.select(*TRACK_ROW.names, F.explode("credits").alias("artist_id"))
    first = arrivals.groupBy("artist_id").agg(F.min("arrived").alias("arrived"))
    met = needed.join(first, "artist_id").groupBy(*TRACK_ROW.names).agg(F.count(F.lit(1)).alias("n"), F.max("arrived").alias("arrived"))
    waited = met.where(F.col("n") == F.size("credits")).select("id", F.greatest("received_at", "arrived").alias("complete_at"))
    return waited.unionByName(rows.where(F.size("credits") == 0).select("id", F.col("received_at").alias("complete_at")))


def complete_tracks(spark: SparkSession, tracks: str, artists: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """``id, first_received, complete_at`` of every track with a complete row, from streams of both
    deliveries.

    A clean row is complete from when it and all artists it credits have arrived, by their
    ``received_at``. ``complete_at`` is the earliest such time of the track's rows and
    ``first_received`` the earliest arrival of any of them. Rows without an id are ignored.

    Rows that wait are kept in files, not in streaming state, so they can wait for ever. Each
    micro-batch looks again at its own rows and at earlier ones that credit an artist who is new
    or turns out to have arrived earlier. All times are least ones, so neither the order of
    arrival nor a micro-batch that runs twice changes the result.
    """
    roots = {name: f"{out.rstrip('/')}/{name}" for name in ("rows", "arrivals", "complete")}

    def settle(batch: DataFrame, epoch: int) -> None:
        new_rows = batch.where("credits IS NOT NULL").select(*TRACK_ROW.names).distinct()
        new_rows = spark.read.schema(TRACK_ROW).parquet(commits.commit(new_rows, roots["rows"], epoch))
        known = commits.read_before(spark, roots["arrivals"], ARRIVAL, epoch)
        arrived = batch.where("credits IS NULL").groupBy(F.col("id").alias("artist_id")).agg(F.min("received_at").alias("arrived"))
        before = known.groupBy("artist_id").agg(F.min("arrived").alias("before"))
        earlier = arrived.join(before, "artist_id", "left").where("before IS NULL OR arrived < before").select(*ARRIVAL.names)
        earlier = spark.read.schema(ARRIVAL).parquet(commits.commit(earlier, roots["arrivals"], epoch))

        old_rows = commits.read_before(spark, roots["rows"], TRACK_ROW, epoch)
        touched = old_rows.select(*TRACK_ROW.names, F.explode("credits").alias("artist_id")).join(earlier, "artist_id", "left_semi")
        rows = new_rows.unionByName(touched.select(*TRACK_ROW.names)).distinct()
        commits.commit(_completed(rows, known.unionByName(earlier)), roots["complete"], epoch)

    track_rows = C.clean_tracks(delivery_stream(spark, tracks, DELIVERY_SCHEMA_TRACKS, files_per_trigger), keep=["received_at"])
    artist_rows = delivery_stream(spark, artists, DELIVERY_SCHEMA_ARTISTS, files_per_trigger)
    both = track_rows.select("id", "received_at", F.array_sort(F.array_distinct("id_artists")).alias("credits")).unionByName(
        artist_rows.select("id", "received_at", F.lit(None).cast("array<string>").alias("credits"))
    )
    run_available(both.where("id IS NOT NULL").writeStream.foreachBatch(settle), f"{out.rstrip('/')}/_checkpoint")

    complete = commits.read_all(spark, roots["complete"], COMPLETE).groupBy("id").agg(F.min("complete_at").alias("complete_at"))
    first = commits.read_all(spark, roots["rows"], TRACK_ROW).groupBy("id").agg(F.min("received_at").alias("first_received"))
    return complete.join(first, "id").select("id", "first_received", "complete_at")
