-- Towns of at least 20000 inhabitants plus every town.
SELECT * FROM towns WHERE population >= 20000 UNION ALL SELECT * FROM towns
