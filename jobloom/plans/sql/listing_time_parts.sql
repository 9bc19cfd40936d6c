-- Calendar parts and arrival delay of each listing change.
SELECT change_id, changed_at, CAST(changed_at AS DATE) AS change_date,
       CAST(date_trunc('month', changed_at) AS TIMESTAMP) AS change_month,
       CAST(isodow(changed_at) AS INTEGER) AS change_dow,
       CAST(floor((epoch_us(loaded_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds,
       version_ts = CAST(floor(epoch_us(changed_at) / 1000000) AS BIGINT) AS same_second
FROM listing_versions
