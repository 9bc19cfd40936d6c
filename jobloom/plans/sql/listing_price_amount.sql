-- Signed whole price from the money text, then thousands rounded toward zero.
WITH a AS (
  SELECT change_id, house_id, money,
         CASE WHEN regexp_matches(money, '^\s*-') THEN -1 ELSE 1 END
           * try_cast(nullif(regexp_replace(money, '[^0-9]', '', 'g'), '') AS BIGINT) AS price_amount
  FROM listing_versions
)
SELECT change_id, house_id, money, price_amount,
       CAST(trunc(price_amount / 1000) AS BIGINT) AS price_thousands FROM a
