-- Uptake, completions, median hours and mean score of every current course.
WITH assignments AS (
    SELECT * FROM source_assignments
    WHERE instancecode IS NOT NULL AND user_id IS NOT NULL
        AND course_id IS NOT NULL AND assigned_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instancecode, user_id, course_id, assigned_date ORDER BY change_id DESC) = 1
),
courses AS (
    SELECT * FROM source_courses
    WHERE instancecode IS NOT NULL AND course_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instancecode, course_id ORDER BY change_id DESC) = 1
)
SELECT instancecode, course_id, course_name,
    count(user_id) AS n_assignments,
    count(DISTINCT user_id) AS n_learners,
    count(completed_date) AS n_completed,
    median((epoch_us(completed_date) - epoch_us(assigned_date)) / 3600e6)
        FILTER (WHERE completed_date >= assigned_date) AS median_hours,
    avg(score) FILTER (WHERE completed_date IS NOT NULL AND score BETWEEN 0 AND 100) AS avg_score
FROM courses LEFT JOIN assignments USING (instancecode, course_id)
GROUP BY instancecode, course_id, course_name
