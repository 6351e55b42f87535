"""Publishing jobs: plain CSV deliveries and zipped deliveries under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import cleaning as C
from tracklake.operators import loading as L
from tracklake.operators import publish as P
from tracklake.schemas import ARTIST_RAW_COLUMNS, TRACK_COLUMNS, TRACK_RAW_COLUMNS
from tracklake.session import source_key, work_dir
from tracklake.sources import archives as Z
from tracklake.sources import delivered as D
from tracklake.sources.catalog_csv import read_catalog_csv, write_catalog_csv


def clean_publish_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Clean raw deliveries, keep credited artists, publish both as CSV; report row counts."""
    out = work_dir(spark, "published", source_key(base))
    return P.publish(spark, D.raw_tracks(spark, base, False), D.raw_artists(spark, base, False), out)


def csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Published tracks written in the catalog CSV dialect and read back by header."""
    path = work_dir(spark, "round_trip")
    published = C.published_form(C.clean_tracks(D.raw_tracks(spark, base, False)))
    write_catalog_csv(published, path)
    return read_catalog_csv(spark, path, TRACK_COLUMNS)


def zip_csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Raw track records of the top-level tracks.csv of every delivered archive."""
    return Z.scan_member_csv(D.archive_files(spark, base), Z.TRACKS_MEMBER, TRACK_RAW_COLUMNS)


def archive_member_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Every member of every delivered archive and whether the catalog scan reads it."""
    return Z.archive_inventory(D.archive_files(spark, base))


def archive_clean_publish(spark: SparkSession, base: str) -> DataFrame:
    """Scan archives' tracks.csv and artists.csv, then clean and publish like plain deliveries."""
    return publish_archives(spark, D.archive_files(spark, base), work_dir(spark, "published_archives", source_key(base)))


def publish_archives(spark: SparkSession, archives: DataFrame, out: str) -> DataFrame:
    """Publish the tracks and artists of all archives to ``out``. Each archive is opened once: its
    records are written to the staging folder, apart by member."""
    members = {Z.TRACKS_MEMBER: TRACK_RAW_COLUMNS, Z.ARTISTS_MEMBER: ARTIST_RAW_COLUMNS}
    path = f"{out.rstrip('/')}/_staged/members"
    scanned = Z.scan_members_csv(archives, members)
    scanned.write.mode("overwrite").partitionBy("member").parquet(path)
    records = spark.read.schema(scanned.schema).parquet(path)
    tracks, artists = (records.where(F.col("member") == m).select(*columns) for m, columns in members.items())
    return P.publish(spark, tracks, artists, out)


def publish_loadable_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Publish one version of every track and credited artist that a typed load accepts, and
    quarantine the rest; report both row counts."""
    out = work_dir(spark, "loadable", source_key(base))
    return P.publish_loadable(spark, D.raw_tracks(spark, base), D.raw_artists(spark, base), out)


def load_published_csv(spark: SparkSession, base: str) -> DataFrame:
    """Publish raw deliveries as CSV, then bulk-load the published folders into a fresh
    key-checked catalog as one batch (read by position, typed, key-checked through
    staging); returns the batch's outcome."""
    out = work_dir(spark, "published_for_load", source_key(base))
    P.publish(spark, D.raw_tracks(spark, base, False), D.raw_artists(spark, base, False), out)
    tracks, artists = P.published_batch(spark, out)
    return L.load_batches(spark, tracks, artists, work_dir(spark, "catalog_from_csv"))
