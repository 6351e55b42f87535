"""Streaming jobs over the delivery tables under a base folder.

Each job keeps its checkpoint and output in the shared work folder, keyed by the input,
so running it again resumes: files already read are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.session import source_key, work_dir
from tracklake.streaming import jobs as J
from tracklake.streaming.complete_tracks import complete_tracks


def _source(base: str, name: str) -> str:
    # Brace glob: matches the table whether it is one file or a folder of files.
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def _out(spark: SparkSession, job: str, base: str) -> str:
    return work_dir(spark, f"streams/{job}", source_key(base))


def streaming_clean_ingest(spark: SparkSession, base: str) -> DataFrame:
    return J.clean_ingest(spark, _source(base, "track_rows"), _out(spark, "clean_ingest", base))


def streaming_track_upsert(spark: SparkSession, base: str) -> DataFrame:
    return J.track_upsert(spark, _source(base, "track_rows"), _out(spark, "track_upsert", base))


def streaming_delivery_counts(spark: SparkSession, base: str) -> DataFrame:
    return J.delivery_counts(spark, _source(base, "track_rows"), _source(base, "artist_rows"),
                             _out(spark, "delivery_counts", base))


def streaming_hourly_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return J.hourly_arrivals(spark, _source(base, "track_rows"), _out(spark, "hourly_arrivals", base))


def streaming_archive_ingest(spark: SparkSession, base: str) -> DataFrame:
    return J.archive_ingest(spark, _source(base, "archive_files"), _out(spark, "archive_ingest", base))


def streaming_complete_tracks(spark: SparkSession, base: str) -> DataFrame:
    return complete_tracks(spark, _source(base, "track_rows"), _source(base, "artist_rows"),
                           _out(spark, "complete_tracks", base))
