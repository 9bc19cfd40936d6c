-- Per city: houses and a summary of asking prices in whole euros.
WITH h AS (
  SELECT city, try_cast(nullif(regexp_replace(split_part(asking_price, ',', 1), '[^0-9]', '', 'g'), '') AS BIGINT) AS price_eur
  FROM houses
)
SELECT city, count(*) AS houses, count(price_eur) AS priced, min(price_eur) AS min_eur,
       max(price_eur) AS max_eur, avg(price_eur) AS avg_eur
FROM h GROUP BY city
