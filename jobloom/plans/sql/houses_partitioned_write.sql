-- House rows with the year listed, partition columns last.
SELECT house_id, resident_id, street, house_number, postcode, asking_price, built_year, listed_at, city,
       CAST(year(listed_at) AS INTEGER) AS listed_year
FROM houses
