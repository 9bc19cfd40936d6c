-- Pairs of houses registered to the same resident.
WITH h AS (
  SELECT house_id,
         try_cast(nullif(regexp_extract(regexp_replace(resident_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)(\.0)?$', 1), '') AS BIGINT) AS rk
  FROM houses
)
SELECT a.rk AS resident_key, a.house_id AS house_a, b.house_id AS house_b
FROM h a JOIN h b ON a.rk = b.rk AND a.house_id < b.house_id
