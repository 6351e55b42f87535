"""Collaboration-network and sketch jobs over raw deliveries and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.operators import analytics as A
from tracklake.operators import cleaning as C
from tracklake.operators import graph as G
from tracklake.operators import sketches as S
from tracklake.plans import catalog as K
from tracklake.plans.cleaning import clean_tracks
from tracklake.sources import delivered as D


def collaboration_components(spark: SparkSession, base: str) -> DataFrame:
    return G.connected_components(G.credit_rows(clean_tracks(spark, base)))


def most_credited_artist(clean: DataFrame) -> DataFrame:
    """One row: the artist with the most distinct tracks, ties to the smallest id."""
    return A.top_artists_by_tracks(A.credit_counts(clean), n=1).select("artist_id")


def collaboration_distance(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_tracks(spark, base)
    source = most_credited_artist(clean)
    return G.hops_from(G.credit_rows(clean), source).select("artist_id", F.col("hops").cast("int"))


def artist_collaboration_rank(spark: SparkSession, base: str) -> DataFrame:
    """Artists by network centrality, highest score first (ties by artist id).

    The order is a range-partitioned sort; no window numbers the rows, since a window
    without partitions would hold every artist in one task.
    """
    scores = G.collaboration_rank(G.credit_rows(clean_tracks(spark, base)))
    return scores.orderBy(F.col("score").desc(), F.col("artist_id").asc())


def approx_distinct_credited_artists(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_distinct_credited_artists(clean_tracks(spark, base))


def approx_distinct_tracks_per_day(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_distinct_tracks_per_day(D.raw_tracks(spark, base))


def approx_energy_quantiles_by_year(spark: SparkSession, base: str) -> DataFrame:
    return S.approx_energy_quantiles_by_year(K.loaded_tracks(spark, base))


def approx_top_credited_artists(spark: SparkSession, base: str) -> DataFrame:
    return S.heavy_credited_artists(C.track_credits(clean_tracks(spark, base)))
