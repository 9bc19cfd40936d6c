-- One row per change and arrival day.
SELECT DISTINCT change_id, house_id, money, status, changed_at, loaded_at, CAST(loaded_at AS DATE) AS load_date
FROM listing_versions
