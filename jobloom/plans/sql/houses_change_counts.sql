-- Every house with its number of distinct changes and last change.
WITH c AS (SELECT house_id, count(DISTINCT change_id) AS changes, max(changed_at) AS last_changed_at
           FROM listing_versions GROUP BY house_id)
SELECT h.house_id, h.city, coalesce(c.changes, 0) AS changes, c.last_changed_at
FROM houses h LEFT JOIN c ON h.house_id = c.house_id
