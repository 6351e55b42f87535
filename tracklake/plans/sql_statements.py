"""SQL statements (DuckDB dialect) of what some jobs return, over tables named as the
delivered tables (``track_rows``, ``artist_rows``). The tests run them with a second
engine and compare the results with the Spark jobs row for row.

``CLEAN_TRACKS_CTE`` states the cleaning rules once; the report queries build on it.
"""

from __future__ import annotations

from importlib import resources

# White space for names and number text: ASCII blanks, Unicode space separators, U+FEFF.
_WS = r"[\s\x0B\p{Z}\x{FEFF}]"

# Clean track rows (the cleaning rules), with a row number for identity.
CLEAN_TRACKS_CTE = rf"""
WITH raw AS (
  SELECT *, row_number() OVER () AS row_no,
         regexp_replace(duration_ms, '^{_WS}+|{_WS}+$', '', 'g') AS d_trim,
         regexp_replace(danceability, '^{_WS}+|{_WS}+$', '', 'g') AS x_trim,
         regexp_replace(release_date, '^{_WS}+|{_WS}+$', '', 'g') AS date_trim,
         replace(id_artists, '''', '"') AS ids_text
  FROM track_rows
), parsed AS (
  SELECT *,
    CASE WHEN duration_ms IS NULL OR d_trim = '' THEN 0.0
         WHEN regexp_full_match(d_trim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(d_trim AS DOUBLE)
         ELSE 'NaN'::DOUBLE END AS d_num,
    CASE WHEN danceability IS NULL OR x_trim = '' THEN 0.0
         WHEN regexp_full_match(x_trim, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(x_trim AS DOUBLE)
         ELSE 'NaN'::DOUBLE END AS x_num,
    CASE WHEN regexp_full_match(ids_text, '[ \t\n\r]*\[[^\[\]]*\][ \t\n\r]*') AND json_valid(ids_text)
         THEN from_json(ids_text, '["VARCHAR"]') END AS ids,
    CASE WHEN regexp_full_match(date_trim, '\d{{4}}(-\d{{2}}(-\d{{2}})?)?') AND NOT starts_with(date_trim, '0000')
         THEN try_cast(CASE length(date_trim) WHEN 4 THEN date_trim || '-01-01'
                                              WHEN 7 THEN date_trim || '-01' ELSE date_trim END AS DATE)
         END AS rdate
  FROM raw
), checked AS (
  SELECT *,
    CASE WHEN NOT coalesce(regexp_matches(name, '[^\s\x0B\p{{Z}}\x{{FEFF}}]'), false) THEN 'blank_name'
         WHEN d_num < 60000 THEN 'short_duration'
         WHEN ids IS NULL THEN 'bad_id_list' END AS reason
  FROM parsed
), clean AS (
  SELECT row_no, id, name, ids AS id_artists, release_date, date_trim,
    CASE WHEN x_num < 0.5 THEN 'Low' WHEN x_num <= 0.6 THEN 'Medium' WHEN x_num <= 1 THEN 'High'
         ELSE 'Unknown' END AS danceability,
    CAST(year(rdate) AS INTEGER) AS release_year,
    CAST(month(rdate) AS INTEGER) AS release_month,
    CAST(day(rdate) AS INTEGER) AS release_day
  FROM checked WHERE reason IS NULL
), credits AS (
  SELECT row_no, id AS track_id, release_year, unnest(id_artists) AS artist_id,
         generate_subscripts(id_artists, 1) AS position
  FROM clean
)
"""

CLEANING_REJECTS_SQL = CLEAN_TRACKS_CTE + """
SELECT id, source_file, received_at, reason FROM checked WHERE reason IS NOT NULL
"""

CREDITED_ARTIST_IDS_SQL = CLEAN_TRACKS_CTE + """
SELECT DISTINCT artist_id FROM credits
"""

TRACK_CREDITS_SQL = CLEAN_TRACKS_CTE + """
SELECT track_id, CAST(position AS INTEGER) AS position, artist_id FROM credits
"""

KEPT_ARTISTS_SQL = CLEAN_TRACKS_CTE + """
SELECT id, followers, genres, name, popularity FROM artist_rows
WHERE id IN (SELECT artist_id FROM credits)
"""

CREDITS_PER_TRACK_HISTOGRAM_SQL = CLEAN_TRACKS_CTE + """
SELECT CAST(len(id_artists) AS INTEGER) AS credits, count(*) AS rows FROM clean GROUP BY 1
"""

ARTIST_CREDIT_COUNTS_SQL = CLEAN_TRACKS_CTE + """
SELECT artist_id, count(DISTINCT track_id) AS tracks, count(*) AS credits,
       artist_id IN (SELECT id FROM artist_rows WHERE id IS NOT NULL) AS known
FROM credits GROUP BY artist_id
"""

UNCREDITED_ARTISTS_SQL = CLEAN_TRACKS_CTE + """
SELECT id AS artist_id, count(*) AS rows FROM artist_rows
WHERE id IS NOT NULL AND id NOT IN (SELECT artist_id FROM credits)
GROUP BY id
"""

TOP_ARTISTS_BY_TRACKS_SQL = CLEAN_TRACKS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY tracks DESC, artist_id) AS INTEGER) AS rank, artist_id, tracks
FROM (SELECT artist_id, count(DISTINCT track_id) AS tracks FROM credits GROUP BY artist_id)
ORDER BY tracks DESC, artist_id LIMIT 100
"""

TRACK_COUNTS_BY_ARTIST_AND_YEAR_SQL = CLEAN_TRACKS_CTE + """
SELECT artist_id, release_year, count(DISTINCT track_id) AS tracks
FROM credits WHERE track_id IS NOT NULL GROUP BY artist_id, release_year
"""

ARTIST_RELEASE_SPAN_SQL = CLEAN_TRACKS_CTE + """
SELECT artist_id, min(release_year) AS first_year, max(release_year) AS last_year,
       count(DISTINCT track_id) AS tracks
FROM credits GROUP BY artist_id
"""

RELEASE_DATE_PROFILE_SQL = CLEAN_TRACKS_CTE + r"""
SELECT CASE WHEN form <> 'invalid' THEN release_year - release_year % 10 END AS decade, form, count(*) AS rows
FROM (
  SELECT release_year,
    CASE WHEN release_year IS NOT NULL AND regexp_full_match(date_trim, '\d{4}') THEN 'year'
         WHEN release_year IS NOT NULL AND regexp_full_match(date_trim, '\d{4}-\d{2}') THEN 'year_month'
         WHEN release_year IS NOT NULL AND regexp_full_match(date_trim, '\d{4}-\d{2}-\d{2}') THEN 'full_date'
         ELSE 'invalid' END AS form
  FROM clean
) GROUP BY 1, 2
"""

_INLINE = {
    "cleaning_rejects": CLEANING_REJECTS_SQL,
    "credited_artist_ids": CREDITED_ARTIST_IDS_SQL,
    "track_credits": TRACK_CREDITS_SQL,
    "kept_artists": KEPT_ARTISTS_SQL,
    "credits_per_track_histogram": CREDITS_PER_TRACK_HISTOGRAM_SQL,
    "artist_credit_counts": ARTIST_CREDIT_COUNTS_SQL,
    "uncredited_artists": UNCREDITED_ARTISTS_SQL,
    "top_artists_by_tracks": TOP_ARTISTS_BY_TRACKS_SQL,
    "track_counts_by_artist_and_year": TRACK_COUNTS_BY_ARTIST_AND_YEAR_SQL,
    "artist_release_span": ARTIST_RELEASE_SPAN_SQL,
    "release_date_profile": RELEASE_DATE_PROFILE_SQL,
}

_FILES = (
    "latest_track_versions",
    "latest_artist_versions",
    "duplicate_delivery_report",
    "streaming_delivery_counts",
    "artist_follower_changes",
)

QUERIES_WITH_SQL = tuple(_INLINE) + _FILES


def statement(name: str) -> str:
    if name in _INLINE:
        return _INLINE[name]
    return resources.files("tracklake.plans").joinpath("sql", f"{name}.sql").read_text()
