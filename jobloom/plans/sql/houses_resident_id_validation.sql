-- Houses with a valid resident id, typed.
SELECT * FROM (
  SELECT house_id,
         try_cast(nullif(regexp_extract(regexp_replace(resident_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)(\.0)?$', 1), '') AS BIGINT) AS resident_key,
         city
  FROM houses
) WHERE resident_key IS NOT NULL
