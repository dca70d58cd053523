-- Totals, latest course and longest run of active months of every current user.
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
),
months AS (
    SELECT DISTINCT instancecode, user_id, year(completed_date) * 12 + month(completed_date) AS m
    FROM assignments WHERE completed_date IS NOT NULL
),
runs AS (
    SELECT instancecode, user_id, count(*) AS n_months
    FROM (
        SELECT *, m - row_number() OVER (PARTITION BY instancecode, user_id ORDER BY m) AS run
        FROM months)
    GROUP BY instancecode, user_id, run
),
streaks AS (SELECT instancecode, user_id, max(n_months) AS streak FROM runs GROUP BY ALL)
SELECT instancecode, user_id,
    count(assigned_date) AS n_assignments,
    count(completed_date) AS n_completed,
    CAST(coalesce(sum(duration_min) FILTER (WHERE completed_date IS NOT NULL), 0) AS BIGINT)
        AS total_minutes,
    first(course_id ORDER BY completed_date DESC, course_id DESC)
        FILTER (WHERE completed_date IS NOT NULL) AS last_course_id,
    CAST(coalesce(max(streak), 0) AS INTEGER) AS longest_streak
FROM users
LEFT JOIN assignments USING (instancecode, user_id)
LEFT JOIN courses USING (instancecode, course_id)
LEFT JOIN streaks USING (instancecode, user_id)
GROUP BY instancecode, user_id
