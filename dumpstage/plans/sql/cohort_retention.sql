-- The users of each sign-up month who complete a course so many months later.
WITH assignments AS (
    SELECT * FROM source_assignments
    WHERE instancecode IS NOT NULL AND user_id IS NOT NULL
        AND course_id IS NOT NULL AND assigned_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instancecode, user_id, course_id, assigned_date ORDER BY change_id DESC) = 1
),
users AS (
    SELECT * FROM source_users
    WHERE instancecode IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instancecode, user_id ORDER BY change_id DESC) = 1
),
cohorts AS (
    SELECT instancecode, user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM users WHERE created_at IS NOT NULL
),
active AS (
    SELECT DISTINCT cohorts.*,
        CAST(date_diff('month', cohort_month, completed_date) AS INTEGER) AS months_since
    FROM cohorts JOIN assignments USING (instancecode, user_id)
    WHERE completed_date >= cohort_month
)
SELECT cohort_month, months_since, count(*) AS n_active, cohort_size,
    count(*) / cohort_size AS active_share
FROM active
GROUP BY cohort_month, months_since, cohort_size
