-- Track ids delivered more than once: rows, distinct versions, first and last arrival.
SELECT id, count(*) AS rows,
       count(DISTINCT row(name, popularity, duration_ms, explicit, artists, id_artists,
             release_date, danceability, energy, key, loudness, mode, speechiness,
             acousticness, instrumentalness, liveness, valence, tempo, time_signature)) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM track_rows WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
