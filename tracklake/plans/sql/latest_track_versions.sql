-- The most recently received row of each track id (ties: greatest source_file).
SELECT id, name, popularity, duration_ms, explicit, artists, id_artists, release_date,
       danceability, energy, key, loudness, mode, speechiness, acousticness,
       instrumentalness, liveness, valence, tempo, time_signature, source_file, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY received_at DESC, source_file DESC,
      name DESC, popularity DESC, duration_ms DESC, explicit DESC, artists DESC, id_artists DESC,
      release_date DESC, danceability DESC, energy DESC, key DESC, loudness DESC, mode DESC,
      speechiness DESC, acousticness DESC, instrumentalness DESC, liveness DESC, valence DESC,
      tempo DESC, time_signature DESC) AS rn
  FROM track_rows WHERE id IS NOT NULL
) WHERE rn = 1
