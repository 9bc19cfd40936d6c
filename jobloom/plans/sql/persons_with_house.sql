-- Person rows referred to by at least one house.
SELECT * FROM persons p WHERE p.id IN (
  SELECT try_cast(nullif(regexp_extract(regexp_replace(resident_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)(\.0)?$', 1), '') AS BIGINT)
  FROM houses)
