-- Sold listing changes.
SELECT change_id, house_id, money, changed_at, lower(trim(status)) AS status_clean
FROM listing_versions WHERE lower(trim(status)) = 'sold'
