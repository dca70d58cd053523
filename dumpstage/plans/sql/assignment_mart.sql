-- Every current assignment with its user, course and region.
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
courses AS (
    SELECT * FROM source_courses
    WHERE instancecode IS NOT NULL AND course_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instancecode, course_id ORDER BY change_id DESC) = 1
)
SELECT instancecode, user_id, course_id, assigned_date, completed_date,
    email, department, course_name,
    coalesce(region_name, 'unknown') AS region,
    coalesce(nullif(lower(trim(course_category, ' ')), ''), 'unknown') AS category,
    CASE WHEN completed_date >= assigned_date
        THEN CAST(CAST(completed_date AS DATE) - CAST(assigned_date AS DATE) AS INTEGER)
    END AS days_to_complete
FROM assignments
LEFT JOIN users USING (instancecode, user_id)
LEFT JOIN courses USING (instancecode, course_id)
LEFT JOIN instances USING (instancecode)
