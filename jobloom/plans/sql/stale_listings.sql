-- Houses still listed whose listing has been idle for more than 180 days.
WITH cur AS (
  SELECT house_id, status, changed_at,
         row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM listing_versions
), last_change AS (SELECT max(changed_at) AS as_of FROM listing_versions)
SELECT house_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status_clean, changed_at AS last_changed_at,
       CAST(floor((epoch_us(as_of) - epoch_us(changed_at)) / 86400000000) AS INTEGER) AS days_idle
FROM cur, last_change
WHERE rn = 1 AND lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('listed', 'relisted')
  AND changed_at < as_of - INTERVAL 180 DAY
