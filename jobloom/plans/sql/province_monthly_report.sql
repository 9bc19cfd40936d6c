-- Listing activity and mean positive asking price per province and month.
WITH c AS (
  SELECT DISTINCT ON (change_id) change_id, house_id, money, changed_at FROM listing_versions
), p AS (
  SELECT t.province, CAST(date_trunc('month', c.changed_at) AS TIMESTAMP) AS change_month, c.change_id, c.house_id,
         CASE WHEN regexp_matches(c.money, '^\s*-') THEN -1 ELSE 1 END
           * try_cast(nullif(regexp_replace(c.money, '[^0-9]', '', 'g'), '') AS BIGINT) AS price
  FROM c JOIN houses h ON c.house_id = h.house_id JOIN towns t ON h.city = t.town
)
SELECT province, change_month, count(*) AS changes, count(DISTINCT house_id) AS houses,
       avg(price) FILTER (WHERE price > 0) AS avg_price
FROM p GROUP BY 1, 2
