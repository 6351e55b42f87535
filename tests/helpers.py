"""Builders of small raw DataFrames for the tests."""

from tracklake.schemas import ARTIST_RAW_COLUMNS, TRACK_RAW_COLUMNS


def raw_tracks_df(spark, rows, header):
    """Raw track rows from partial records: missing columns take neutral defaults."""
    defaults = {c: "1" for c in TRACK_RAW_COLUMNS}
    defaults["artists"] = "['A']"
    full = []
    for r in rows:
        rec = dict(defaults)
        rec.update(dict(zip(header, r)))
        full.append(tuple(rec[c] for c in TRACK_RAW_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in TRACK_RAW_COLUMNS))


def raw_artists_df(spark, rows, header):
    """Raw artist rows from partial records: missing columns take neutral defaults."""
    defaults = {c: "1" for c in ARTIST_RAW_COLUMNS}
    defaults["genres"] = "[]"
    full = []
    for r in rows:
        rec = dict(defaults)
        rec.update(dict(zip(header, r)))
        full.append(tuple(rec[c] for c in ARTIST_RAW_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in ARTIST_RAW_COLUMNS))
