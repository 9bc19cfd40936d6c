-- Distinct changes and houses per lower-cased tag.
WITH t AS (
  SELECT change_id, house_id, lower(unnest(tags)) AS tag FROM listing_versions
)
SELECT tag, count(DISTINCT change_id) AS changes, count(DISTINCT house_id) AS houses
FROM t WHERE tag IS NOT NULL GROUP BY tag
