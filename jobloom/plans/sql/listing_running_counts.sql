-- Position of each change in its house's history and changes in the trailing 30 days.
WITH c AS (SELECT DISTINCT ON (change_id) change_id, house_id, changed_at FROM listing_versions)
SELECT change_id, house_id, changed_at,
       CAST(row_number() OVER (PARTITION BY house_id ORDER BY changed_at, change_id) AS INTEGER) AS seq,
       count(*) OVER (PARTITION BY house_id ORDER BY changed_at RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND CURRENT ROW) AS changes_30d
FROM c
