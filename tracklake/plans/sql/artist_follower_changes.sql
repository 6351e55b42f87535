-- Artists whose followers text differs between earliest and latest delivery.
WITH r AS (
  SELECT id, followers,
         row_number() OVER (PARTITION BY id ORDER BY received_at ASC, source_file DESC, followers DESC) AS first_rn,
         row_number() OVER (PARTITION BY id ORDER BY received_at DESC, source_file DESC, followers DESC) AS last_rn,
         count(*) OVER (PARTITION BY id) AS deliveries
  FROM artist_rows WHERE id IS NOT NULL
)
SELECT f.id AS artist_id, TRY_CAST(f.followers AS DOUBLE) AS first_followers,
       TRY_CAST(l.followers AS DOUBLE) AS last_followers, f.deliveries
FROM r f JOIN r l ON f.id = l.id AND f.first_rn = 1 AND l.last_rn = 1
WHERE f.followers IS DISTINCT FROM l.followers
