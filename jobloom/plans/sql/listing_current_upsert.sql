-- Each house's newest listing row over the whole log.
SELECT house_id, change_id, money, status, changed_at, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, change_id DESC) AS rn FROM listing_versions
) WHERE rn = 1
