-- Assignments opened, closed and still open, for every instance and day of 2023 and 2024.
WITH assignments AS (
    SELECT * FROM source_assignments
    WHERE instancecode IS NOT NULL AND user_id IS NOT NULL
        AND course_id IS NOT NULL AND assigned_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instancecode, user_id, course_id, assigned_date ORDER BY change_id DESC) = 1
),
spans AS (
    SELECT instancecode, CAST(assigned_date AS DATE) AS opened,
        CASE WHEN completed_date IS NOT NULL
            THEN CAST(greatest(assigned_date, completed_date) AS DATE) END AS closed
    FROM assignments
),
calendar AS (
    SELECT instancecode, CAST(
        unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE
    ) AS calendar_day
    FROM (SELECT DISTINCT instancecode FROM spans)
)
SELECT instancecode, calendar_day,
    count(*) FILTER (WHERE opened = calendar_day) AS n_opened,
    count(*) FILTER (WHERE closed = calendar_day) AS n_closed,
    count(*) FILTER (
        WHERE opened <= calendar_day AND (closed IS NULL OR closed > calendar_day)
    ) AS n_open,
    count(*) FILTER (WHERE closed BETWEEN calendar_day - 6 AND calendar_day) AS n_closed_7d
FROM calendar JOIN spans USING (instancecode)
GROUP BY instancecode, calendar_day
