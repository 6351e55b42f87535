"""Cleaning of raw track deliveries and the artist filter built on it.

All of it is narrow (``filter``/``select``) except the credited-id set, which is one
aggregation, and the artist semi-join. Column order always follows ``schemas``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.functions import parsing as P
from tracklake.schemas import ARTIST_RAW_COLUMNS, DATE_PART_COLUMNS, TRACK_RAW_COLUMNS

# Rejection reasons, in the order the tests run; a row is reported with the first it fails.
BLANK_NAME, SHORT_DURATION, BAD_ID_LIST = "blank_name", "short_duration", "bad_id_list"


def rejection_reason(name: Column, duration_ms: Column, ids: Column) -> Column:
    """The first cleaning test a row fails, or NULL when it passes all of them."""
    return (
        F.when(~P.has_visible_char(name), F.lit(BLANK_NAME))
        .when(~P.keeps_duration(duration_ms), F.lit(SHORT_DURATION))
        .when(ids.isNull(), F.lit(BAD_ID_LIST))
    )


def with_cleaning_outcome(raw: DataFrame) -> DataFrame:
    """Add ``_ids`` (the parsed id list) and ``_reason`` (first failed test or NULL).

    The id list is parsed in its own projection and read twice after it (test and value),
    so the parse runs once per row.
    """
    return raw.withColumn("_ids", P.parse_id_list(F.col("id_artists"))).withColumn(
        "_reason", rejection_reason(F.col("name"), F.col("duration_ms"), F.col("_ids"))
    )


def passes_cleaning() -> Column:
    """Predicate over raw rows: true when the row survives cleaning."""
    return rejection_reason(
        F.col("name"), F.col("duration_ms"), P.parse_id_list(F.col("id_artists"))
    ).isNull()


def to_clean_form(checked: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Rows carrying ``_ids`` in the clean shape, then ``extra`` columns.

    The release date and the danceability score are each read once in a first projection
    (``_date``, ``_dance``); the date parts and the band are taken from those.
    """
    extra = extra or []
    staged = checked.select(
        *TRACK_RAW_COLUMNS, "_ids", *extra,
        P.release_date(F.col("release_date")).alias("_date"),
        P.loose_number(F.col("danceability")).alias("_dance"),
    )
    replaced = {"id_artists": F.col("_ids"), "danceability": P.band_of(F.col("_dance"))}
    cols = [replaced.get(c, F.col(c)).alias(c) for c in TRACK_RAW_COLUMNS]
    cols += [F.year("_date").alias("release_year"), F.month("_date").alias("release_month"),
             F.dayofmonth("_date").alias("release_day")]
    return staged.select(*cols, *[F.col(c) for c in extra])


def clean_tracks(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Drop unusable raw tracks and derive the clean columns.

    A row stays when its name has a visible character, its duration does not read as a
    number below one minute, and its ``id_artists`` parses as a flat list. Kept rows keep
    their text except ``id_artists`` (now ``array<string>``) and ``danceability`` (now its
    band), and gain ``release_year``, ``release_month`` and ``release_day``. Columns named
    in ``keep`` (for example delivery columns) are carried along at the end.
    """
    checked = with_cleaning_outcome(raw)
    return to_clean_form(checked.filter(F.col("_reason").isNull()), keep)


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine: every raw row the cleaning drops, with the first rule it fails."""
    checked = with_cleaning_outcome(raw)
    return checked.filter(F.col("_reason").isNotNull()).select(
        "id", "source_file", "received_at", F.col("_reason").alias("reason")
    )


def quarantine(raw: DataFrame, clean_path: str, rejects_path: str,
               keep: list[str] | None = None) -> None:
    """Write the clean rows and the rejected rows (with reasons) to separate Parquet folders.

    Both come from one outcome per row: the checked rows are kept (memory, spilling to
    disk) for the two writes, so the raw text is parsed once.
    """
    checked = with_cleaning_outcome(raw).persist(StorageLevel.MEMORY_AND_DISK)
    to_clean_form(checked.filter(F.col("_reason").isNull()), keep).write.parquet(clean_path)
    checked.filter(F.col("_reason").isNotNull()).select(
        "id", "source_file", "received_at", F.col("_reason").alias("reason")
    ).write.parquet(rejects_path)
    checked.unpersist()


def track_credits(clean: DataFrame) -> DataFrame:
    """One row per element of each clean row's id list: track_id, 1-based position, artist_id."""
    return clean.select(
        F.col("id").alias("track_id"), F.posexplode("id_artists").alias("pos", "artist_id")
    ).select("track_id", (F.col("pos") + 1).cast("int").alias("position"), "artist_id")


def credited_artist_ids(clean: DataFrame) -> DataFrame:
    """Distinct artist ids credited by clean tracks (exact comparison).

    The distinct is a hash aggregate with a map-side partial step, so a hot artist
    credited on a large share of tracks collapses to one row per map task before the
    shuffle.
    """
    return clean.select(F.explode("id_artists").alias("artist_id")).distinct()


def kept_artists(artists_raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw artist rows whose id some clean track credits; repeats and re-deliveries stay.

    A left-semi join: the artist side is never widened, and adaptive execution picks a
    broadcast of the id set at run time only when its measured size allows it.
    """
    ids = credited_artist_ids(clean)
    return artists_raw.select(*ARTIST_RAW_COLUMNS).join(
        ids, F.col("id") == F.col("artist_id"), "left_semi"
    )


def published_form(clean: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Clean tracks as the published CSV holds them: 23 text columns.

    ``id_artists`` becomes compact JSON (``["a","b"]``), ``artists`` its raw text encoded as
    one JSON string (outer quotes added; NULL gives ``""``), and the date parts decimal text.
    """
    replaced = {
        "artists": P.json_text(F.col("artists")),
        "id_artists": P.lower_hex_escapes(F.to_json(F.col("id_artists"))),
    }
    cols = [replaced.get(c, F.col(c)).alias(c) for c in TRACK_RAW_COLUMNS]
    cols += [F.col(c).cast("string").alias(c) for c in DATE_PART_COLUMNS]
    return clean.select(*cols, *[F.col(c) for c in (extra or [])])
