-- The towns list, unchanged.
SELECT * FROM towns
