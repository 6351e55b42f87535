"""Cleaning jobs over the raw deliveries under a base folder (``track_rows``, ``artist_rows``).

Each function takes ``(spark, base)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import cleaning as C
from tracklake.operators import loading as L
from tracklake.schemas import DELIVERY_COLUMNS
from tracklake.session import source_key, work_dir
from tracklake.sources import delivered as D


def clean_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Every raw track row that survives cleaning, in the clean shape."""
    return C.clean_tracks(D.raw_tracks(spark, base, with_delivery=False))


def cleaning_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every raw track row the cleaning drops, with the first rule it fails.

    The run writes the clean tracks and the quarantined rows to separate folders of a new
    run folder and returns the quarantine as written.
    """
    out = work_dir(spark, f"quarantine/{source_key(base)}")
    C.quarantine(D.raw_tracks(spark, base), f"{out}/clean", f"{out}/rejects", keep=DELIVERY_COLUMNS)
    return spark.read.parquet(f"{out}/rejects")


def credited_artist_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct artist ids credited by clean tracks."""
    return C.credited_artist_ids(clean_tracks(spark, base))


def kept_artists(spark: SparkSession, base: str) -> DataFrame:
    """Raw artist rows (5 text columns) credited by at least one clean track."""
    return C.kept_artists(D.raw_artists(spark, base, with_delivery=False), clean_tracks(spark, base))


def track_credits(spark: SparkSession, base: str) -> DataFrame:
    """One row per credit of each clean track row, with its 1-based position."""
    return C.track_credits(clean_tracks(spark, base))


def published_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Clean tracks in the text form of the published tracks CSV."""
    return C.published_form(clean_tracks(spark, base))


def load_blockers(spark: SparkSession, base: str) -> DataFrame:
    """Published track values that the typed catalog load would reject, with their delivery."""
    clean = C.clean_tracks(D.raw_tracks(spark, base), keep=["source_file", "received_at"])
    published = C.published_form(clean, extra=["source_file", "received_at"])
    return L.value_violations(published, L.TRACKS, ["id", "source_file", "received_at"])


def typed_value_violations(spark: SparkSession, base: str) -> DataFrame:
    """Every published batch value that fails typed conversion, per batch, table, row and column."""
    parts = []
    for table, exports in ((L.TRACKS, D.track_exports(spark, base)), (L.ARTISTS, D.artist_exports(spark, base))):
        v = L.value_violations(exports.withColumn("row_id", F.col("id")), table, ["batch_id", "row_id"])
        parts.append(v.select("batch_id", F.lit(table).alias("table_name"), "row_id", "column_name", "value"))
    return parts[0].unionByName(parts[1])
