"""Approximate counts and quantiles with stated error bounds.

All of them are single aggregations whose partial states (HyperLogLog++ registers,
quantile summaries, per-key counts) merge map-side, so their shuffles carry sketches, not
rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; 1% keeps the estimate well
# inside a 5% error bound.
DISTINCT_RSD = 0.01

# Quantile summary accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_credited_artists(clean: DataFrame) -> DataFrame:
    """Estimated number of distinct artist ids credited by clean tracks."""
    return clean.select(F.explode("id_artists").alias("artist_id")).agg(
        F.approx_count_distinct("artist_id", DISTINCT_RSD).cast("double").alias("estimate")
    )


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def approx_distinct_tracks_per_day(raw_tracks: DataFrame) -> DataFrame:
    """Estimated distinct track ids received per UTC day."""
    return (
        raw_tracks.filter(F.col("id").isNotNull())
        .groupBy(utc_day("received_at").alias("day"))
        .agg(F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("estimate"))
    )


def approx_energy_quantiles_by_year(tracks: DataFrame) -> DataFrame:
    """Energy quartiles per release year from quantile summaries, with the exact count."""
    valid = tracks.filter(
        F.col("release_year").isNotNull() & F.col("energy").isNotNull() & ~F.isnan("energy")
    )
    q = F.percentile_approx("energy", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return valid.groupBy("release_year").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "release_year", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def heavy_credited_artists(credits: DataFrame, share: float = 0.01) -> DataFrame:
    """Artists holding at least ``share`` of all credits, with their credit counts.

    Counts per artist are combined map-side, so the hottest artist costs one partial row
    per task. The total is one number, summed from the per-artist counts (which are kept
    for the second pass instead of recounting the credits).
    """
    per_artist = (
        credits.groupBy("artist_id").agg(F.count(F.lit(1)).alias("estimate"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    total = per_artist.agg(F.sum("estimate")).first()[0] or 0
    return per_artist.filter(F.col("estimate") >= F.lit(share * total)).select("artist_id", "estimate")
