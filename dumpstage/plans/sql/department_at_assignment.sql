-- Monthly assignments by the department that the user was in at the time.
WITH assignments AS (
    SELECT * FROM source_assignments
    WHERE instancecode IS NOT NULL AND user_id IS NOT NULL
        AND course_id IS NOT NULL AND assigned_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instancecode, user_id, course_id, assigned_date ORDER BY change_id DESC) = 1
),
placed AS (
    SELECT assigned_date, completed_date, (
        SELECT department FROM source_users u
        WHERE u.instancecode = a.instancecode AND u.user_id = a.user_id
            AND u.changed_at <= a.assigned_date
        ORDER BY u.changed_at DESC, u.change_id DESC LIMIT 1
    ) AS held
    FROM assignments a
)
SELECT CAST(date_trunc('month', assigned_date) AS DATE) AS month_start,
    coalesce(nullif(lower(trim(held, ' ')), ''), 'unknown') AS department,
    count(*) AS n_assignments,
    count(completed_date) AS n_completed
FROM placed
GROUP BY ALL
