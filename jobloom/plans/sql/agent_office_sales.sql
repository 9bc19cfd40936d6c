-- Sales per estate agent's office.
WITH c AS (
  SELECT DISTINCT change_id, house_id, changed_at, details,
         CASE WHEN NOT regexp_matches(money, '^\s*-') THEN try_cast(nullif(regexp_replace(money, '[^0-9]', '', 'g'), '') AS BIGINT) END AS price
  FROM listing_versions
  WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'sold'
    AND json_valid(details) AND starts_with(trim(details), '{') AND NOT regexp_matches(details, ',\s*[}\]]')
)
SELECT json_extract_string(details, '$.agent.office') AS office, count(*) AS sales, count(DISTINCT house_id) AS houses,
       CAST(sum(price) FILTER (price > 0) AS BIGINT) AS total_eur, max(changed_at) AS last_sale_at
FROM c WHERE json_type(details, '$.agent.office') = 'VARCHAR'
GROUP BY ALL
