-- Each priced house in its transfer-tax band with the tax.
WITH h AS (
  SELECT house_id, try_cast(nullif(regexp_replace(split_part(asking_price, ',', 1), '[^0-9]', '', 'g'), '') AS BIGINT) AS price_eur
  FROM houses
)
SELECT h.house_id, h.price_eur, b.band_id, h.price_eur * b.rate AS tax_eur
FROM h JOIN tax_bands b ON b.lower_eur <= h.price_eur AND (b.upper_eur IS NULL OR h.price_eur < b.upper_eur)
