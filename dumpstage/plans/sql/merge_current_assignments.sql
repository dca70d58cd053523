-- The latest change of every assignment.
WITH assignments AS (
    SELECT * FROM source_assignments
    WHERE instancecode IS NOT NULL AND user_id IS NOT NULL
        AND course_id IS NOT NULL AND assigned_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instancecode, user_id, course_id, assigned_date ORDER BY change_id DESC) = 1
)
SELECT instancecode, user_id, course_id, assigned_date,
    change_id, completed_date, due_date, status, score, app_version
FROM assignments
