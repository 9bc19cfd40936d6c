-- Closed market periods per province and month, following each house's changes one by one.
WITH RECURSIVE c AS (
  SELECT DISTINCT change_id, house_id, changed_at, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s FROM listing_versions
), e AS (
  SELECT *, row_number() OVER (PARTITION BY house_id ORDER BY changed_at, change_id) AS n
  FROM c WHERE s IN ('listed', 'relisted', 'sold', 'withdrawn')
), walk AS (
  SELECT house_id, n, s, changed_at,
         CASE WHEN s IN ('listed', 'relisted') THEN changed_at END AS open_at, CAST(NULL AS TIMESTAMP) AS closed_from
  FROM e WHERE n = 1
  UNION ALL
  SELECT e.house_id, e.n, e.s, e.changed_at,
         CASE WHEN e.s IN ('listed', 'relisted') THEN coalesce(w.open_at, e.changed_at) END,
         CASE WHEN e.s IN ('sold', 'withdrawn') THEN w.open_at END
  FROM walk w JOIN e ON e.house_id = w.house_id AND e.n = w.n + 1
)
SELECT t.province, date_trunc('month', w.changed_at) AS close_month,
       count(*) FILTER (w.s = 'sold') AS sold,
       count(*) FILTER (w.s = 'withdrawn') AS withdrawn,
       avg(epoch_us(w.changed_at) - epoch_us(w.closed_from)) FILTER (w.s = 'sold') / 86400000000 AS avg_days,
       quantile_cont((epoch_us(w.changed_at) - epoch_us(w.closed_from)) / 86400000000, 0.5) FILTER (w.s = 'sold') AS median_days
FROM walk w JOIN houses h USING (house_id) JOIN towns t ON h.city = t.town
WHERE w.closed_from IS NOT NULL
GROUP BY ALL
