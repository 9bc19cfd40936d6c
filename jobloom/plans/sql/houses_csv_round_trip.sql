-- House columns as text, as a headerless CSV file gives them back.
SELECT CAST(house_id AS VARCHAR) AS _c0, resident_id AS _c1, city AS _c2, asking_price AS _c3,
       CAST(built_year AS VARCHAR) AS _c4
FROM houses
