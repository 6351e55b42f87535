"""Structured Streaming jobs over delivery folders.

Every job reads its input as a file stream, so newly landed files are picked up by later
triggers; the stream's checkpoint records which files were read, and restarts resume from
it. Jobs run with ``availableNow`` here (process what has landed, then stop); on a cluster
the same queries run with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.operators import cleaning as C
from tracklake.operators import dedup as DD
from tracklake.operators.publish import ARTISTS, TRACKS
from tracklake.schemas import (
    ARTIST_RAW_COLUMNS,
    DELIVERY_COLUMNS,
    TRACK_COLUMNS,
    TRACK_RAW_COLUMNS,
)
from tracklake.sources import archives as Z
from tracklake.sources.catalog_csv import read_catalog_csv, write_catalog_csv
from tracklake.streaming import commits

DELIVERY_SCHEMA_TRACKS = T.StructType(
    [T.StructField(c, T.StringType()) for c in TRACK_RAW_COLUMNS + ["source_file"]]
    + [T.StructField("received_at", T.TimestampType())]
)
DELIVERY_SCHEMA_ARTISTS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ARTIST_RAW_COLUMNS + ["source_file"]]
    + [T.StructField("received_at", T.TimestampType())]
)


def delivery_stream(spark: SparkSession, path: str, schema: T.StructType,
                    files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet delivery files at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_available(query_writer, checkpoint: str) -> None:
    """Process what has landed since the last run, then stop."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# --- clean ingest ------------------------------------------------------------------------

def clean_ingest(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Append the clean form of every passing delivery row to the table at ``out``.

    The Parquet file sink commits each micro-batch's files in its own log together with
    the source offsets, so after a stop the query resumes where it left off and no row is
    lost or written twice. Returns the table.
    """
    stream = delivery_stream(spark, source, DELIVERY_SCHEMA_TRACKS)
    clean = C.clean_tracks(stream, keep=DELIVERY_COLUMNS)
    run_available(clean.writeStream.format("parquet").option("path", f"{out}/table"), f"{out}/_checkpoint")
    return spark.read.schema(clean.schema).parquet(f"{out}/table")


# --- keyed upsert ------------------------------------------------------------------------

# Epochs between compactions of the keyed catalog's deltas into a snapshot.
COMPACT_EVERY = 20


def track_upsert(spark: SparkSession, source: str, out: str, compact_every: int = COMPACT_EVERY,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Keep a track catalog keyed by id current from a stream of deliveries.

    The merge rule (newest passing version per id wins) is idempotent and does not depend
    on order, so merging is done on read: each micro-batch commits only its own rows,
    reduced to the newest passing version per id, as a delta, which costs the size of the
    micro-batch, not of the catalog. The catalog is the newest version per id over the
    latest snapshot and the deltas after it; every ``compact_every`` epochs that result is
    committed as a new snapshot. Late rows never replace newer entries, and a replayed
    micro-batch adds a delta that changes nothing.
    """
    schema = _upsert_schema(spark)

    def merge(batch: DataFrame, epoch: int) -> None:
        commits.commit(DD.upsert_tracks(None, batch), f"{out}/deltas", epoch)
        if (epoch + 1) % compact_every == 0:
            commits.commit(keyed_catalog(spark, out, schema), f"{out}/snapshots", epoch)

    stream = delivery_stream(spark, source, DELIVERY_SCHEMA_TRACKS, files_per_trigger)
    run_available(stream.writeStream.foreachBatch(merge), f"{out}/_checkpoint")
    return keyed_catalog(spark, out, schema)


def keyed_catalog(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The keyed track catalog: the latest snapshot merged with every later delta."""
    snapshots = commits.committed_folders(spark, f"{out}/snapshots")
    after = snapshots[-1][0] if snapshots else -1
    rows = commits.read_since(spark, f"{out}/deltas", schema, after)
    if snapshots:
        rows = spark.read.schema(schema).parquet(snapshots[-1][1]).unionByName(rows)
    return DD.latest_per_id(rows, TRACK_COLUMNS)


def _upsert_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], DELIVERY_SCHEMA_TRACKS)
    return DD.upsert_tracks(None, empty).schema


# --- delivery monitoring -----------------------------------------------------------------

def _file_date(dataset: str) -> F.Column:
    """The date in the file's path; NULL where it has none."""
    return F.regexp_extract("source_file", rf"incoming/{dataset}/(\d{{4}}-\d{{2}}-\d{{2}})", 1).try_cast("date")


def delivery_counts(spark: SparkSession, tracks_source: str, artists_source: str, out: str) -> DataFrame:
    """Rows and late rows per dataset and file date, over streams of both deliveries.

    A row is late when it arrives 24 hours or more after the start of its file date. No
    watermark is set, because no row may be dropped: the state is one row per dataset and
    file date, which grows with the number of days, not with the rows.
    """
    def tagged(path: str, schema: T.StructType, dataset: str) -> DataFrame:
        s = delivery_stream(spark, path, schema)
        d = _file_date(dataset)
        # Seconds since the epoch on both sides, so the cut-off is midnight UTC in any session.
        late = F.unix_seconds(s["received_at"]) >= (F.unix_date(d).cast("bigint") + 1) * 86400
        return s.select(F.lit(dataset).alias("dataset"), d.alias("file_date"), late.alias("late"))

    both = tagged(tracks_source, DELIVERY_SCHEMA_TRACKS, "tracks").unionByName(
        tagged(artists_source, DELIVERY_SCHEMA_ARTISTS, "artists"))
    counts = both.groupBy("dataset", "file_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("late"), 1)).alias("late_rows"))
    table = f"{out}/counts"

    def save(batch: DataFrame, epoch: int) -> None:
        commits.commit(batch, table, epoch)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(save), f"{out}/_checkpoint")
    schema = "dataset string, file_date date, rows bigint, late_rows bigint"
    return commits.read_latest(spark, table, T._parse_datatype_string(schema))


def hourly_arrivals(spark: SparkSession, source: str, out: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Rows, clean rows and distinct ids per hourly arrival window.

    Streaming aggregation cannot count distinct values, so the state is kept one level
    finer, per (hour, id): its row and clean-row counts. In update mode each trigger emits
    only the (hour, id) groups it changed, with their running counts, and commits them as a
    delta. The result takes each group's newest counts and folds them per hour: sums of the
    counts and the number of non-NULL ids. No watermark is set, so late rows are always
    counted.
    """
    s = delivery_stream(spark, source, DELIVERY_SCHEMA_TRACKS, files_per_trigger)
    per_id = s.groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(C.passes_cleaning(), 1)).alias("clean_rows"))
    groups = f"{out}/groups"

    def save(batch: DataFrame, epoch: int) -> None:
        commits.commit(batch.withColumn("epoch", F.lit(epoch).cast("bigint")), groups, epoch)

    run_available(per_id.writeStream.outputMode("update").foreachBatch(save), f"{out}/_checkpoint")
    schema = T._parse_datatype_string(
        "window_start timestamp, id string, rows bigint, clean_rows bigint, epoch bigint")
    newest = (
        commits.read_all(spark, groups, schema)
        .groupBy("window_start", "id")
        .agg(F.max(F.struct("epoch", "rows", "clean_rows")).alias("v"))
    )
    return newest.groupBy("window_start").agg(
        F.sum("v.rows").alias("rows"), F.sum("v.clean_rows").alias("clean_rows"),
        F.count("id").alias("distinct_ids"))


# --- archive ingest ----------------------------------------------------------------------

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def archive_ingest(spark: SparkSession, source: str, out: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Pick up landed archives and publish their contents incrementally.

    Each micro-batch reads only archives no earlier epoch read (a replayed epoch redoes its
    own work), commits their raw records, and publishes as its own committed part:

    * the clean form of its new tracks (clean rows never change once published);
    * the artist rows that become kept: new rows whose id any track read so far credits,
      and earlier rows whose id a new track credits for the first time. The set of credited
      ids grows with each epoch and is committed too, so no epoch rescans earlier tracks.

    Work per micro-batch follows its new archives, plus one pass over earlier artist rows for
    newly credited ids. When all landed archives are read, the parts together replace the
    folders ``{out}/tracks`` and ``{out}/artists``, unless nothing is new. Returns the total
    ``(dataset, rows)`` over all epochs.
    """
    roots = {name: f"{out}/{name}" for name in (
        "archives", "records", "raw_artists", "credited", "published_tracks", "published_artists", "counts")}
    artist_schema = Z.member_schema(ARTIST_RAW_COLUMNS)
    credited_schema = T.StructType([T.StructField("artist_id", T.StringType())])
    path_schema = T.StructType([T.StructField("path", T.StringType())])

    def committed(df: DataFrame, name: str, epoch: int, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(commits.commit(df, roots[name], epoch))

    def published(df: DataFrame, name: str, epoch: int) -> int:
        obs = Observation(f"{name}_{epoch}")
        commits.commit(df.observe(obs, F.count(F.lit(1)).alias("rows")), roots[name], epoch,
                       write=write_catalog_csv)
        return int(obs.get["rows"])

    def ingest(batch: DataFrame, epoch: int) -> None:
        seen = commits.read_before(spark, roots["archives"], path_schema, epoch)
        unread = committed(batch.select("path").distinct().join(seen, "path", "left_anti"),
                           "archives", epoch, path_schema)
        fresh = batch.join(unread, "path", "left_semi").dropDuplicates(["path"])
        members = {Z.TRACKS_MEMBER: TRACK_RAW_COLUMNS, Z.ARTISTS_MEMBER: ARTIST_RAW_COLUMNS}
        scanned = Z.scan_members_csv(fresh, members)
        scanned = committed(scanned, "records", epoch, scanned.schema)
        new_tracks, new_artists = (
            scanned.where(F.col("member") == m).select(*columns, "archive", "line") for m, columns in members.items()
        )
        clean_new = C.clean_tracks(new_tracks.select(*TRACK_RAW_COLUMNS))
        credited_before = commits.read_before(spark, roots["credited"], credited_schema, epoch)
        newly_credited = committed(
            C.credited_artist_ids(clean_new).join(credited_before, "artist_id", "left_anti"),
            "credited", epoch, credited_schema)
        credited_now = credited_before.unionByName(newly_credited)
        committed(new_artists, "raw_artists", epoch, artist_schema)
        old_artists = commits.read_before(spark, roots["raw_artists"], artist_schema, epoch)
        kept_new = (
            new_artists.join(credited_now, F.col("id") == F.col("artist_id"), "left_semi")
            .unionByName(old_artists.join(newly_credited, F.col("id") == F.col("artist_id"), "left_semi"))
            .select(*ARTIST_RAW_COLUMNS)
        )
        n_tracks = published(C.published_form(clean_new), "published_tracks", epoch)
        n_artists = published(kept_new, "published_artists", epoch)
        counts = spark.createDataFrame([("tracks", n_tracks), ("artists", n_artists)],
                                       "dataset string, rows bigint")
        commits.commit(counts, roots["counts"], epoch)

    stream = delivery_stream(spark, source, ARCHIVE_SCHEMA, files_per_trigger)
    run_available(stream.writeStream.foreachBatch(ingest), f"{out}/_checkpoint")
    _republish(spark, out)
    counts = commits.read_all(spark, roots["counts"], T._parse_datatype_string("dataset string, rows bigint"))
    return counts.groupBy("dataset").agg(F.sum("rows").cast("bigint").alias("rows"))


def _republish(spark: SparkSession, out: str) -> None:
    """Replace the published folders if parts were committed since that was last done.

    The epoch they reach is noted after both are written, so a run that was cut short is made up for.
    """
    reached, noted = (commits.committed_folders(spark, f"{out}/{name}")[-1:] for name in ("counts", "republished"))
    if reached and (not noted or noted[0][0] < reached[0][0]):
        for rows, name in zip(archive_published(spark, out), (TRACKS, ARTISTS)):
            write_catalog_csv(rows, f"{out}/{name}", replace=True)
        commits.commit(spark.read.parquet(reached[0][1]), f"{out}/republished", reached[0][0])


def archive_published(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The tracks and artists published by ``archive_ingest`` so far (all committed parts)."""
    parts = []
    for name, columns in (("published_tracks", TRACK_COLUMNS), ("published_artists", ARTIST_RAW_COLUMNS)):
        folders = [f for _, f in commits.committed_folders(spark, f"{out}/{name}")]
        parts.append(read_catalog_csv(spark, folders, columns) if folders
                     else spark.createDataFrame([], ", ".join(f"{c} string" for c in columns)))
    return parts[0], parts[1]
