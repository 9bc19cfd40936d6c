-- The resident's record valid at each listing change.
WITH c AS (
  SELECT DISTINCT lv.change_id, lv.house_id, lv.changed_at,
         try_cast(nullif(regexp_extract(regexp_replace(h.resident_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)(\.0)?$', 1), '') AS BIGINT) AS resident_key
  FROM listing_versions lv LEFT JOIN houses h USING (house_id)
), m AS (
  SELECT c.*, p.firstname, p.lastname, p.email, p.updated_at AS valid_from,
         row_number() OVER (PARTITION BY change_id ORDER BY p.updated_at DESC NULLS LAST, p.firstname NULLS LAST, p.lastname NULLS LAST, p.email NULLS LAST) AS n
  FROM c LEFT JOIN persons p ON p.id = c.resident_key AND p.updated_at <= c.changed_at
)
SELECT * EXCLUDE (n) FROM m WHERE n = 1
