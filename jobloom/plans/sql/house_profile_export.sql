-- One wide row per house: province, current resident name, current listing.
WITH h AS (
  SELECT house_id, city,
         try_cast(nullif(regexp_extract(regexp_replace(resident_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)(\.0)?$', 1), '') AS BIGINT) AS rk
  FROM houses
), p AS (
  SELECT id, nullif(concat_ws(' ', nullif(regexp_replace(firstname, '^\s+|\s+$', '', 'g'), ''),
                                   nullif(regexp_replace(lastname, '^\s+|\s+$', '', 'g'), '')), '') AS resident_name,
         row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, firstname ASC NULLS LAST, lastname ASC NULLS LAST) AS rn
  FROM persons
), l AS (
  SELECT house_id, status, money, row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM listing_versions
)
SELECT h.house_id, h.city, t.province, p.resident_name, l.status, l.money
FROM h LEFT JOIN towns t ON h.city = t.town
       LEFT JOIN p ON p.id = h.rk AND p.rn = 1
       LEFT JOIN l ON l.house_id = h.house_id AND l.rn = 1
