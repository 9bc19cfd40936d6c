-- Distinct changes and houses per cleaned status and year of change.
SELECT CASE WHEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('listed', 'under_offer', 'sold', 'withdrawn', 'relisted')
            THEN lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) ELSE 'unknown' END AS status_clean,
       CAST(year(changed_at) AS INTEGER) AS change_year,
       count(DISTINCT change_id) AS changes, count(DISTINCT house_id) AS houses
FROM listing_versions GROUP BY 1, 2
