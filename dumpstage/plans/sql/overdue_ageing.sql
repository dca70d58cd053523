-- The training of active users that is overdue on 2025-01-01.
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
)
SELECT coalesce(region_name, 'unknown') AS region,
    coalesce(nullif(lower(trim(department, ' ')), ''), 'unknown') AS department,
    CASE WHEN DATE '2025-01-01' - due_date <= 30 THEN '1-30'
        WHEN DATE '2025-01-01' - due_date <= 90 THEN '31-90'
        WHEN DATE '2025-01-01' - due_date <= 365 THEN '91-365'
        ELSE '366+' END AS age_band,
    count(*) AS n_overdue,
    count(DISTINCT (instancecode, user_id)) AS n_users,
    min(due_date) AS oldest_due
FROM assignments
JOIN users USING (instancecode, user_id)
LEFT JOIN instances USING (instancecode)
WHERE completed_date IS NULL AND due_date < DATE '2025-01-01' AND is_active
GROUP BY 1, 2, 3
