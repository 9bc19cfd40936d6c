-- Houses per energy label of their current listing.
WITH cur AS (
  SELECT attrs, row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM listing_versions
)
SELECT element_at(attrs, 'energy_label')[1] AS label, count(*) AS houses FROM cur WHERE rn = 1 GROUP BY 1
