"""Publishing tracks and artists as CSV folders in a fixed place.

``{out}/tracks`` and ``{out}/artists`` hold the newest publish: every run replaces both, so a
reader needs to know nothing but ``out``. The rows are worked out and written to ``{out}/_staged``
before the first folder is replaced, which keeps the time short in which the two differ. A run
ends with one line in ``{out}/_published``. Row counts are observed during the writes, so the data
is not read a second time to count it. One publisher at a time may use a folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracklake.functions.conversion import convert
from tracklake.operators import cleaning as C
from tracklake.operators import dedup as DD
from tracklake.schemas import ARTIST_RAW_COLUMNS, ARTIST_SQL_TYPES, TRACK_COLUMNS, TRACK_SQL_TYPES
from tracklake.sources.catalog_csv import read_catalog_csv, write_catalog_csv

TRACKS, ARTISTS = "tracks", "artists"


def _staged(df: DataFrame, out: str, name: str) -> DataFrame:
    """The rows as written to the staging folder of ``out``, replacing those of earlier runs."""
    path = f"{out.rstrip('/')}/_staged/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_counted(df: DataFrame, path: str, name: str) -> int:
    obs = Observation(name)
    write_catalog_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, replace=True)
    return int(obs.get["rows"])


def _replace_published(spark: SparkSession, tracks: DataFrame, artists: DataFrame, out: str) -> tuple[int, int]:
    """Write both folders, then the line that ends the run; returns their row counts."""
    out = out.rstrip("/")
    n_tracks = _write_counted(tracks, f"{out}/{TRACKS}", "published_tracks")
    n_artists = _write_counted(artists, f"{out}/{ARTISTS}", "published_artists")
    run = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    record = spark.createDataFrame(
        [(run, n_tracks, n_artists)], "run string, tracks long, artists long"
    ).withColumn("published_at", F.current_timestamp())
    record.coalesce(1).write.mode("append").json(f"{out}/_published")
    return n_tracks, n_artists


def publish(spark: SparkSession, raw_tracks: DataFrame, raw_artists: DataFrame, out: str) -> DataFrame:
    """Clean tracks, keep credited artists, publish both; returns ``(dataset, rows)``.

    ``raw_tracks`` holds the 20 text columns and ``raw_artists`` the 5; other columns are
    ignored.
    """
    # Both outputs read the clean tracks, so the raw text is parsed once. The artist filter then
    # reads a single column of them.
    clean = _staged(C.clean_tracks(raw_tracks), out, TRACKS)
    kept = C.kept_artists(raw_artists.select(*ARTIST_RAW_COLUMNS), clean)
    n_tracks, n_artists = _replace_published(spark, C.published_form(clean), kept, out)
    return spark.createDataFrame([(TRACKS, n_tracks), (ARTISTS, n_artists)], "dataset string, rows bigint")


def _as_loaded(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Text as a load finds it in the CSV folders, where empty text is NULL, and ``loadable``:
    whether the row has an id and every value converts to its catalog type."""
    texts = df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in types], *[c for c in df.columns if c not in types])
    loadable: Column = F.col("id").isNotNull()
    for name, sql_type in types.items():
        loadable = loadable & convert(F.col(name), sql_type)[1]
    return texts.withColumn("loadable", loadable)


def publish_loadable(spark: SparkSession, raw_tracks: DataFrame, raw_artists: DataFrame, out: str) -> DataFrame:
    """Publish what a typed load accepts, once for every track and artist; returns
    ``(dataset, published, quarantined)``.

    Tracks are the newest clean version of each id, artists the newest version of each one that
    a published track credits. Rows without an id or with a value that does not convert go to
    ``{out}/_quarantine/tracks`` and ``.../artists`` instead (Parquet), and a quarantined track
    credits nobody. As ids are unique and all values convert, the published folders load into an
    empty catalog as one batch. A rerun replaces all four folders.
    """
    out = out.rstrip("/")
    entries = DD.upsert_tracks(None, raw_tracks).withColumn("credits", F.col("id_artists"))
    tracks = _staged(_as_loaded(C.published_form(entries, extra=["credits"]), TRACK_SQL_TYPES), out, TRACKS)
    credited = tracks.where("loadable").select(F.explode("credits").alias("artist_id")).distinct()
    newest = DD.latest_artist_versions(raw_artists).select(*ARTIST_RAW_COLUMNS)
    kept = newest.join(credited, F.col("id") == F.col("artist_id"), "left_semi")
    artists = _staged(_as_loaded(kept, ARTIST_SQL_TYPES), out, ARTISTS)

    quarantined = []
    for name, rows in ((TRACKS, tracks.drop("credits")), (ARTISTS, artists)):
        obs = Observation(f"quarantined_{name}")
        refused = rows.where("NOT loadable").drop("loadable").observe(obs, F.count(F.lit(1)).alias("rows"))
        refused.write.mode("overwrite").parquet(f"{out}/_quarantine/{name}")
        quarantined.append(int(obs.get["rows"]))
    published = _replace_published(
        spark, tracks.where("loadable").select(*TRACK_COLUMNS), artists.where("loadable").select(*ARTIST_RAW_COLUMNS), out
    )
    return spark.createDataFrame(
        list(zip((TRACKS, ARTISTS), published, quarantined)), "dataset string, published bigint, quarantined bigint"
    )


def current_publish(spark: SparkSession, out: str):
    """The record of the latest publish to ``out``: run, row counts, published_at."""
    latest = spark.read.json(f"{out.rstrip('/')}/_published").orderBy(F.col("run").desc()).first()
    if latest is None:
        raise FileNotFoundError(f"nothing published under {out}")
    return latest


def read_published(spark: SparkSession, out: str, by_position: bool = False) -> tuple[DataFrame, DataFrame]:
    """The currently published tracks and artists, every column as text."""
    out = out.rstrip("/")
    return (
        read_catalog_csv(spark, f"{out}/{TRACKS}", TRACK_COLUMNS, by_position),
        read_catalog_csv(spark, f"{out}/{ARTISTS}", ARTIST_RAW_COLUMNS, by_position),
    )


def published_batch(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """The latest publish as one load batch: its CSV rows read by position, tagged with the
    publish run as ``batch_id`` and its time as ``exported_at``."""
    record = current_publish(spark, out)
    tracks, artists = read_published(spark, out, by_position=True)
    tag = [F.lit(record["run"]).alias("batch_id"),
           F.lit(record["published_at"]).cast("timestamp").alias("exported_at")]
    return tracks.select("*", *tag), artists.select("*", *tag)
