-- Resident records with the year updated.
SELECT *, CAST(year(updated_at) AS INTEGER) AS updated_year FROM persons
