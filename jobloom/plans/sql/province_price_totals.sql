-- Asking price totals of the houses of each province.
WITH h AS (
  SELECT city, try_cast(nullif(regexp_replace(split_part(asking_price, ',', 1), '[^0-9]', '', 'g'), '') AS BIGINT) AS price_eur
  FROM houses
)
SELECT t.province, count(*) AS houses, CAST(sum(h.price_eur) AS BIGINT) AS total_eur,
       avg(h.price_eur) AS avg_eur, count(DISTINCT t.town) AS towns
FROM h JOIN towns t ON h.city = t.town GROUP BY t.province
