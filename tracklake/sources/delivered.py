"""Readers for the delivered catalog tables stored as Parquet under one base folder.

Each table is ``{base}/{name}.parquet``. Readers select only the columns a job needs,
so Parquet column pruning applies from the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.schemas import ARTIST_RAW_COLUMNS, DELIVERY_COLUMNS, TRACK_RAW_COLUMNS

TRACK_ROWS = "track_rows"
ARTIST_ROWS = "artist_rows"
TRACK_EXPORTS = "track_exports"
ARTIST_EXPORTS = "artist_exports"
ARCHIVE_FILES = "archive_files"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def raw_tracks(spark: SparkSession, base: str, with_delivery: bool = True) -> DataFrame:
    """Raw track records: the 20 CSV columns as text, then ``source_file`` and ``received_at``."""
    cols = TRACK_RAW_COLUMNS + (DELIVERY_COLUMNS if with_delivery else [])
    return table(spark, base, TRACK_ROWS).select(*cols)


def raw_artists(spark: SparkSession, base: str, with_delivery: bool = True) -> DataFrame:
    """Raw artist records: the 5 CSV columns as text, then the delivery columns."""
    cols = ARTIST_RAW_COLUMNS + (DELIVERY_COLUMNS if with_delivery else [])
    return table(spark, base, ARTIST_ROWS).select(*cols)


def track_exports(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, TRACK_EXPORTS)


def artist_exports(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, ARTIST_EXPORTS)


def archive_files(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, ARCHIVE_FILES)
