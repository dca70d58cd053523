-- Current assignments without their user or their course.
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
SELECT a.instancecode, a.user_id, a.course_id, a.assigned_date, a.app_version,
    u.change_id IS NULL AS missing_user,
    c.change_id IS NULL AS missing_course
FROM assignments a
LEFT JOIN users u USING (instancecode, user_id)
LEFT JOIN courses c USING (instancecode, course_id)
WHERE u.change_id IS NULL OR c.change_id IS NULL
