-- One row of whole-log totals.
SELECT count(*) AS rows, count(DISTINCT change_id) AS changes, count(DISTINCT house_id) AS houses,
       min(changed_at) AS first_change, max(changed_at) AS last_change,
       count(*) FILTER (WHERE loaded_at > changed_at + INTERVAL 1 DAY) AS late_rows
FROM listing_versions
