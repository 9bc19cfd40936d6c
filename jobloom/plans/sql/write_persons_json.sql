-- Resident records, unchanged.
SELECT * FROM persons
