-- Status transitions of consecutive changes of a house, per province and year.
WITH c AS (
  SELECT DISTINCT change_id, house_id, changed_at, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s FROM listing_versions
), n AS (
  SELECT change_id, house_id, changed_at,
         CASE WHEN s IN ('listed', 'relisted', 'sold', 'withdrawn', 'under_offer') THEN s ELSE 'unknown' END AS to_status
  FROM c
), l AS (
  SELECT *, lag(to_status) OVER (PARTITION BY house_id ORDER BY changed_at, change_id) AS from_status FROM n
)
SELECT province, year(changed_at) AS change_year, from_status, to_status, count(*) AS transitions, count(DISTINCT house_id) AS houses
FROM l JOIN houses USING (house_id) JOIN towns ON city = town
WHERE from_status IS NOT NULL
GROUP BY ALL
