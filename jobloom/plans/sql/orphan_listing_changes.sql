-- Houses present in the change log but not in the house table.
SELECT house_id, count(DISTINCT change_id) AS changes, min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
FROM listing_versions WHERE house_id NOT IN (SELECT house_id FROM houses WHERE house_id IS NOT NULL)
GROUP BY house_id
