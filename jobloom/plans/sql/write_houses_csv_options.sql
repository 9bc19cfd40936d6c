-- House rows, unchanged.
SELECT * FROM houses
