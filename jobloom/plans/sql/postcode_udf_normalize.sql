-- Postcodes in the form of four digits, a space and two upper-case letters.
WITH p AS (SELECT house_id, postcode, upper(regexp_replace(postcode, '\s', '', 'g')) AS c FROM houses)
SELECT house_id, postcode,
       CASE WHEN regexp_full_match(c, '[0-9]{4}[A-Z]{2}') THEN substr(c, 1, 4) || ' ' || substr(c, 5, 2) END AS postcode_norm
FROM p
