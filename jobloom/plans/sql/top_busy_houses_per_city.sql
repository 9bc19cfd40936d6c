-- The houses with the most listing changes per city, ranks up to 3 with ties.
WITH c AS (SELECT house_id, count(DISTINCT change_id) AS changes FROM listing_versions GROUP BY house_id),
r AS (
  SELECT h.city, c.house_id, c.changes, CAST(rank() OVER (PARTITION BY h.city ORDER BY c.changes DESC) AS INTEGER) AS rank
  FROM c JOIN houses h ON c.house_id = h.house_id
)
SELECT * FROM r WHERE rank <= 3
