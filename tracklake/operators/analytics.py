"""Reports over clean tracks, raw artists and the loaded catalog.

Counting distinct tracks per artist is written with ``count_distinct``, which Spark plans
as two aggregations: first on ``(artist, track)``, then on ``artist``, each with a map-side
partial step. An artist credited on a large share of all tracks therefore never sends its
raw credits to one task; only per-partition partial counts travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklake.functions.parsing import strip_whitespace


def credits_with_track(clean: DataFrame, *extra: str) -> DataFrame:
    """``(track_id, artist_id, *extra)`` for every element of every clean row's id list."""
    return clean.select(
        F.col("id").alias("track_id"), *extra, F.explode("id_artists").alias("artist_id")
    )


def credit_counts(clean: DataFrame) -> DataFrame:
    """Per credited artist id: distinct non-NULL tracks and all credits."""
    return credits_with_track(clean).groupBy("artist_id").agg(
        F.count_distinct("track_id").alias("tracks"), F.count(F.lit(1)).alias("credits")
    )


def artist_credit_counts(clean: DataFrame, artists_raw: DataFrame) -> DataFrame:
    """The credit counts, and whether each artist is known."""
    counts = credit_counts(clean)
    known = artists_raw.select(F.col("id").alias("artist_id")).distinct().withColumn("_known", F.lit(True))
    return counts.join(known, "artist_id", "left").select(
        "artist_id", "tracks", "credits", F.coalesce(F.col("_known"), F.lit(False)).alias("known")
    )


def uncredited_artists(clean: DataFrame, artists_raw: DataFrame) -> DataFrame:
    """Artist ids no clean track credits, with how many raw rows hold each."""
    credited = clean.select(F.explode("id_artists").alias("artist_id")).distinct()
    return (
        artists_raw.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("artist_id")).agg(F.count(F.lit(1)).alias("rows"))
        .join(credited, "artist_id", "left_anti")
    )


def top_artists_by_tracks(credit_counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` artists with the most distinct tracks; ties by artist id in binary order.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged once, so only ``n`` rows
    per partition move; ranking the final ``n`` rows needs no further shuffle of data.
    """
    top = credit_counts.orderBy(F.col("tracks").desc(), F.col("artist_id").asc()).limit(n)
    order = Window.orderBy(F.col("tracks").desc(), F.col("artist_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "artist_id", "tracks")


def collaboration_pairs(clean: DataFrame) -> DataFrame:
    """Unordered pairs of distinct artists sharing a track id, with the number of shared tracks.

    A track id's artists are the union of its rows' lists. Repeats collapse in a distinct
    on ``(track, artist)`` first; each track's sorted artist set then yields its pairs by
    exploding every artist with its position and, for each, the slice of artists after it
    (built-in array functions, no lambdas), so every pair is counted once per track and no
    join multiplies rows.
    """
    per_track = (
        credits_with_track(clean.filter(F.col("id").isNotNull())).select("track_id", "artist_id")
        .distinct()
        .groupBy("track_id").agg(F.array_sort(F.collect_list("artist_id")).alias("a"))
        .filter(F.size("a") > 1)
    )
    return (
        per_track.select("a", F.posexplode("a").alias("i", "artist_a"))
        .select("artist_a", F.explode(F.slice("a", F.col("i") + 2, F.size("a"))).alias("artist_b"))
        .groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("tracks"))
    )


def track_counts_by_artist_and_year(clean: DataFrame) -> DataFrame:
    """Distinct track ids per credited artist and release year (NULL year is its own group)."""
    return (
        credits_with_track(clean.filter(F.col("id").isNotNull()), "release_year")
        .groupBy("artist_id", "release_year").agg(F.count_distinct("track_id").alias("tracks"))
    )


def release_date_profile(clean: DataFrame) -> DataFrame:
    """Rows per release decade and date precision (year, year_month, full_date, invalid)."""
    s = strip_whitespace(F.col("release_date"))
    valid = F.col("release_year").isNotNull()
    form = (
        F.when(valid & s.rlike(r"^\d{4}\z"), F.lit("year"))
        .when(valid & s.rlike(r"^\d{4}-\d{2}\z"), F.lit("year_month"))
        .when(valid & s.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.lit("full_date"))
        .otherwise(F.lit("invalid"))
    )
    decade = F.when(form != "invalid", F.col("release_year") - F.col("release_year") % 10)
    return (
        clean.select(decade.cast("int").alias("decade"), form.alias("form"))
        .groupBy("decade", "form").agg(F.count(F.lit(1)).alias("rows"))
    )


def credits_per_track_histogram(clean: DataFrame) -> DataFrame:
    """How many clean rows have each id-list length."""
    return (
        clean.select(F.size("id_artists").cast("int").alias("credits"))
        .groupBy("credits").agg(F.count(F.lit(1)).alias("rows"))
    )


def artist_release_span(clean: DataFrame) -> DataFrame:
    """First and last release year per credited artist, and its distinct track count."""
    return credits_with_track(clean, "release_year").groupBy("artist_id").agg(
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.count_distinct("track_id").alias("tracks"),
    )


def energy_rank_within_year(tracks: DataFrame) -> DataFrame:
    """Percent rank of each track's energy within its release year.

    ``pct_rank = (r - 1) / (n - 1)`` with ``r`` one more than the number of lower energies.
    Equal ``(year, energy)`` rows are first counted together, so the ordered window runs
    over distinct energies of a year rather than over its rows; the ranks are joined back
    on the pair. NaN sorts above every number and equals itself, in the window and the join.
    """
    valid = tracks.filter(F.col("release_year").isNotNull() & F.col("energy").isNotNull())
    per_value = valid.groupBy("release_year", "energy").agg(F.count(F.lit(1)).alias("c"))
    by_energy = Window.partitionBy("release_year").orderBy("energy")
    whole_year = Window.partitionBy("release_year")
    ranks = per_value.select(
        "release_year", "energy",
        (F.sum("c").over(by_energy) - F.col("c")).alias("lower"),
        F.sum("c").over(whole_year).alias("n"),
    ).select(
        "release_year", "energy",
        F.when(F.col("n") == 1, F.lit(0.0))
        .otherwise(F.col("lower").cast("double") / (F.col("n") - 1)).alias("pct_rank"),
    )
    return valid.select("id", "release_year", "energy").join(ranks, ["release_year", "energy"]).select(
        "id", "release_year", "energy", "pct_rank"
    )


def yearly_catalog_summary(tracks: DataFrame) -> DataFrame:
    """Per release year: size, mean energy and duration, explicit share and band counts."""
    band = F.col("danceability")
    return tracks.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.avg("energy").alias("avg_energy"),
        F.avg("duration_ms").alias("avg_duration_ms"),
        (F.sum(F.col("explicit").cast("int")) / F.count("explicit")).alias("explicit_share"),
        F.count(F.when(band == "Low", 1)).alias("low"),
        F.count(F.when(band == "Medium", 1)).alias("medium"),
        F.count(F.when(band == "High", 1)).alias("high"),
        F.count(F.when(band == "Unknown", 1)).alias("unknown"),
    )


def followers_by_band(track_followers: DataFrame) -> DataFrame:
    """How follower totals spread over danceability bands."""
    return (
        track_followers.groupBy("danceability").agg(
            F.count(F.lit(1)).alias("tracks"),
            F.count("total_followers").alias("with_total"),
            F.sum("total_followers").alias("sum_total"),
        )
        .withColumn("avg_total", F.when(F.col("with_total") > 0, F.col("sum_total") / F.col("with_total")))
    )


def top_followed_tracks_per_year(tracks: DataFrame, totals: DataFrame, n: int = 10) -> DataFrame:
    """Tracks ranked within their release year by follower total, rank at most ``n``, ties kept.

    ``totals`` holds ``(id, total_followers)``. ``rank() <= n`` plans a partial group limit
    before the shuffle, so each map task forwards at most its own top rows per year.
    """
    rows = (
        tracks.select("id", "name", "release_year").filter(F.col("release_year").isNotNull())
        .join(totals.filter(F.col("total_followers").isNotNull()), "id")
    )
    by_total = Window.partitionBy("release_year").orderBy(F.col("total_followers").desc())
    return (
        rows.withColumn("rank", F.rank().over(by_total).cast("int"))
        .filter(F.col("rank") <= n)
        .select("release_year", "rank", "id", "name", "total_followers")
    )
