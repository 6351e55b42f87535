"""Learned jobs: popularity prediction, audio clusters and similar tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.operators import audio as AU
from tracklake.operators import dedup as DD
from tracklake.operators import neighbours as N
from tracklake.plans import catalog as K
from tracklake.sources import delivered as D


def popularity_model(spark: SparkSession, base: str) -> DataFrame:
    examples = AU.popularity_examples(DD.latest_track_versions(D.raw_tracks(spark, base)))
    return AU.popularity_model(examples)


def track_audio_clusters(spark: SparkSession, base: str) -> DataFrame:
    return AU.audio_clusters(K.loaded_tracks(spark, base))


def similar_tracks(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest tracks of every catalog track by audio features."""
    return N.similar_tracks(K.loaded_tracks(spark, base))
