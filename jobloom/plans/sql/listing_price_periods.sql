-- Periods of unchanged status and price per house.
WITH c AS (
  SELECT DISTINCT change_id, house_id, changed_at,
         CASE WHEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('listed', 'under_offer', 'sold', 'withdrawn', 'relisted')
              THEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) ELSE 'unknown' END AS status_clean,
         CASE WHEN regexp_matches(money, '^\s*-') THEN -1 ELSE 1 END
           * try_cast(nullif(regexp_replace(money, '[^0-9]', '', 'g'), '') AS BIGINT) AS price_amount
  FROM listing_versions
), f AS (
  SELECT *, CASE WHEN lag(change_id) OVER w IS NULL
                   OR status_clean IS DISTINCT FROM lag(status_clean) OVER w
                   OR price_amount IS DISTINCT FROM lag(price_amount) OVER w THEN 1 ELSE 0 END AS starts
  FROM c WINDOW w AS (PARTITION BY house_id ORDER BY changed_at, change_id)
), n AS (
  SELECT *, sum(starts) OVER (PARTITION BY house_id ORDER BY changed_at, change_id ROWS UNBOUNDED PRECEDING) AS period_no FROM f
), g AS (
  SELECT house_id, period_no, min(changed_at) AS valid_from, count(*) AS changes,
         first(status_clean ORDER BY changed_at, change_id) AS status_clean,
         first(price_amount ORDER BY changed_at, change_id) AS price_amount
  FROM n GROUP BY house_id, period_no
)
SELECT house_id, CAST(period_no AS INTEGER) AS period_no, status_clean, price_amount, valid_from,
       lead(valid_from) OVER (PARTITION BY house_id ORDER BY period_no) AS valid_to, changes
FROM g
