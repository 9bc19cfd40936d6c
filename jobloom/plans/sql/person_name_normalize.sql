-- Display name, matching key, mail domain and key hash of each resident record.
WITH n AS (
  SELECT id, email,
         nullif(concat_ws(' ', nullif(regexp_replace(firstname, '^\s+|\s+$', '', 'g'), ''),
                               nullif(regexp_replace(lastname, '^\s+|\s+$', '', 'g'), '')), '') AS full_name
  FROM persons
)
SELECT id, full_name, lower(nfc_normalize(full_name)) AS name_key,
       CASE WHEN contains(email, '@') THEN lower(split_part(email, '@', -1)) END AS email_domain,
       CASE WHEN full_name IS NOT NULL THEN md5(lower(nfc_normalize(full_name))) END AS name_hash
FROM n
