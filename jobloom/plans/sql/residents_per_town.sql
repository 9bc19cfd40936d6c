-- Distinct residents and houses per known town.
WITH h AS (
  SELECT house_id, city,
         try_cast(nullif(regexp_extract(regexp_replace(resident_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)(\.0)?$', 1), '') AS BIGINT) AS rk
  FROM houses
)
SELECT t.town_id, t.town, count(DISTINCT h.rk) AS residents, count(DISTINCT h.house_id) AS houses
FROM h JOIN towns t ON h.city = t.town
WHERE h.rk IN (SELECT id FROM persons)
GROUP BY t.town_id, t.town
