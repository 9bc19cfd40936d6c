-- Consecutive status pairs per house, counted per year of the later change.
WITH c AS (
  SELECT DISTINCT change_id, house_id, changed_at,
         CASE WHEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('listed', 'under_offer', 'sold', 'withdrawn', 'relisted')
              THEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) ELSE 'unknown' END AS status_clean
  FROM listing_versions
), p AS (
  SELECT *, lag(status_clean) OVER (PARTITION BY house_id ORDER BY changed_at, change_id) AS prev FROM c
)
SELECT prev AS from_status, status_clean AS to_status, CAST(year(changed_at) AS INTEGER) AS change_year,
       count(*) AS transitions, count(DISTINCT house_id) AS houses
FROM p WHERE prev IS NOT NULL GROUP BY 1, 2, 3
