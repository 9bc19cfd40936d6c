-- Residents linked by equal mail addresses, followed link by link.
WITH RECURSIVE p AS (
  SELECT DISTINCT id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS k FROM persons
), l AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM p a JOIN p b USING (k)
), r AS (
  SELECT DISTINCT id, id AS other FROM p
  UNION
  SELECT r.id, l.b FROM r JOIN l ON l.a = r.other
), g AS (
  SELECT id, min(other) AS group_id FROM r GROUP BY id
)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
