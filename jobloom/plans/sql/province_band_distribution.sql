-- Priced houses per province and tax band with their total tax.
WITH h AS (
  SELECT house_id, city, try_cast(nullif(regexp_replace(split_part(asking_price, ',', 1), '[^0-9]', '', 'g'), '') AS BIGINT) AS price_eur
  FROM houses
)
SELECT t.province, b.band_id, count(*) AS houses, sum(h.price_eur * b.rate) AS tax_eur, avg(h.price_eur) AS avg_price_eur
FROM h JOIN towns t ON h.city = t.town
       JOIN tax_bands b ON b.lower_eur <= h.price_eur AND (b.upper_eur IS NULL OR h.price_eur < b.upper_eur)
GROUP BY t.province, b.band_id
