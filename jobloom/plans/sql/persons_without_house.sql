-- Person rows no house refers to.
SELECT * FROM persons p WHERE NOT EXISTS (
  SELECT 1 FROM houses h
  WHERE try_cast(nullif(regexp_extract(regexp_replace(h.resident_id, '^\s+|\s+$', '', 'g'), '^([0-9]+)(\.0)?$', 1), '') AS BIGINT) = p.id)
