-- Tracks with the followers of the catalog artists they credit; an artist listed twice counts twice.
SELECT t.id, t.name, t.popularity, t.energy, t.danceability, c.total_followers
FROM tracks t JOIN (
  SELECT track_id, sum(followers) AS total_followers
  FROM (SELECT id AS track_id, explode(split(translate(id_artists, '[]', ''), ',')) AS piece FROM tracks)
  JOIN artists a ON a.id = btrim(piece, '"')
  GROUP BY track_id
) c ON c.track_id = t.id
