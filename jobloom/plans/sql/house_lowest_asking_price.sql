-- The change with the lowest asking price of each house.
WITH c AS (
  SELECT house_id, change_id,
         CASE WHEN NOT regexp_matches(money, '^\s*-') THEN nullif(try_cast(nullif(regexp_replace(money, '[^0-9]', '', 'g'), '') AS BIGINT), 0) END AS price_eur,
         status, changed_at
  FROM listing_versions
)
SELECT DISTINCT ON (house_id) * FROM c ORDER BY house_id, price_eur ASC NULLS LAST, changed_at DESC, change_id DESC
