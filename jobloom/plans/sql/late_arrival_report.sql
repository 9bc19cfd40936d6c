-- Per arrival day: changes loaded, late ones and the worst delay in hours.
WITH c AS (
  SELECT change_id, min(loaded_at) AS loaded_at, max(changed_at) AS changed_at FROM listing_versions GROUP BY change_id
)
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS arrived,
       count(*) FILTER (WHERE loaded_at > changed_at + INTERVAL 24 HOUR) AS late,
       max((epoch_us(loaded_at) - epoch_us(changed_at)) / 3600000000.0) AS max_delay_hours
FROM c GROUP BY 1
