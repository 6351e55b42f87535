-- The most recently received row of each artist id (ties: greatest source_file).
SELECT id, followers, genres, name, popularity, source_file, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY received_at DESC, source_file DESC,
      followers DESC, genres DESC, name DESC, popularity DESC) AS rn
  FROM artist_rows WHERE id IS NOT NULL
) WHERE rn = 1
