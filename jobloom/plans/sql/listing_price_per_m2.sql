-- Price per square metre from the money text and the floor area in the details JSON.
WITH p AS (
  SELECT change_id,
         CASE WHEN regexp_matches(money, '^\s*-') THEN -1 ELSE 1 END
           * try_cast(nullif(regexp_replace(money, '[^0-9]', '', 'g'), '') AS BIGINT) AS price_amount,
         CASE WHEN json_valid(details) AND starts_with(trim(details), '{') AND NOT regexp_matches(details, ',\s*[}\]]')
              THEN try_cast(json_extract(details, '$.area_m2') AS INTEGER) END AS area_m2
  FROM listing_versions
)
SELECT change_id, price_amount, area_m2,
       CASE WHEN price_amount IS NOT NULL AND area_m2 IS NOT NULL AND area_m2 <> 0 THEN
         sign(price_amount) * sign(area_m2)
           * ((2 * abs(price_amount) * 100 + abs(area_m2)) // (2 * abs(area_m2))) / 100.0
       END AS price_per_m2,
       CASE WHEN price_amount > 0 THEN log10(price_amount) END AS log_price
FROM p
