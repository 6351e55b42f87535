-- Rows and late rows (24 hours or more after the file date's midnight UTC) per dataset and file date.
WITH d AS (
  SELECT 'tracks' AS dataset,
         CAST(regexp_extract(source_file, 'incoming/tracks/(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date,
         received_at FROM track_rows
  UNION ALL
  SELECT 'artists', CAST(regexp_extract(source_file, 'incoming/artists/(\d{4}-\d{2}-\d{2})', 1) AS DATE),
         received_at FROM artist_rows
)
SELECT dataset, file_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch(received_at) >= epoch(CAST(file_date AS TIMESTAMP)) + 86400) AS late_rows
FROM d GROUP BY dataset, file_date
