-- Tracks that credit an artist with followers, with the followers of those artists.
SELECT t.id, t.name, t.popularity, t.duration_ms, t.explicit, t.artists, t.id_artists, t.release_date,
  t.danceability, t.energy, t.key, t.loudness, t.mode, t.speechiness, t.acousticness,
  t.instrumentalness, t.liveness, t.valence, t.tempo, t.time_signature, t.release_year,
  t.release_month, t.release_day,
  c.total_followers
FROM tracks t JOIN (
  SELECT track_id, sum(followers) AS total_followers
  FROM (SELECT id AS track_id, explode(split(translate(id_artists, '[]', ''), ',')) AS piece FROM tracks)
  JOIN artists a ON a.id = btrim(piece, '"') AND a.followers > 0
  GROUP BY track_id
) c ON c.track_id = t.id
