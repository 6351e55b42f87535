-- Tracks with the highest energy of their release year, ties included.
SELECT id, name, popularity, duration_ms, explicit, artists, id_artists, release_date, danceability,
  energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence,
  tempo, time_signature, release_year, release_month, release_day
FROM (
  SELECT *, rank() OVER (PARTITION BY release_year ORDER BY energy DESC) AS place
  FROM tracks WHERE release_year IS NOT NULL AND energy IS NOT NULL
)
WHERE place = 1
ORDER BY release_year
