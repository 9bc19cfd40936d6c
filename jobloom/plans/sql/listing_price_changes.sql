-- Previous asking price of the same house and the difference, per change.
WITH c AS (
  SELECT DISTINCT ON (change_id) change_id, house_id, changed_at,
         CASE WHEN regexp_matches(money, '^\s*-') THEN -1 ELSE 1 END
           * try_cast(nullif(regexp_replace(money, '[^0-9]', '', 'g'), '') AS BIGINT) AS price_amount
  FROM listing_versions
), l AS (
  SELECT *, lag(price_amount) OVER (PARTITION BY house_id ORDER BY changed_at, change_id) AS prev_amount FROM c
)
SELECT change_id, house_id, changed_at, price_amount, prev_amount, price_amount - prev_amount AS delta FROM l
