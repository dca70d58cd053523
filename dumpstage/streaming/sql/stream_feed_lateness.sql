-- Deliveries and their lag by instance, for the week that starts at each midnight.
WITH deliveries AS (
    SELECT instancecode,
        CAST(extracted_at AS DATE) - CAST(unnest(range(7)) AS INTEGER) AS period_start,
        CAST(floor((epoch_us(extracted_at) - epoch_us(changed_at)) / 1e6) AS BIGINT) AS seconds_late
    FROM source_assignments WHERE instancecode IS NOT NULL
)
SELECT instancecode, period_start,
    count(*) AS n_rows,
    count(*) FILTER (WHERE seconds_late > 86400) AS n_late,
    max(seconds_late) AS max_lag_seconds
FROM deliveries
GROUP BY instancecode, period_start
