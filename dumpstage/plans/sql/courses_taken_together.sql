-- Pairs of courses that at least three users have both completed.
WITH assignments AS (
    SELECT * FROM source_assignments
    WHERE instancecode IS NOT NULL AND user_id IS NOT NULL
        AND course_id IS NOT NULL AND assigned_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instancecode, user_id, course_id, assigned_date ORDER BY change_id DESC) = 1
),
completed AS (
    SELECT *, count(*) OVER (PARTITION BY instancecode, course_id) AS n_course,
        count(DISTINCT user_id) OVER (PARTITION BY instancecode) AS n_learners
    FROM (
        SELECT DISTINCT instancecode, user_id, course_id
        FROM assignments WHERE completed_date IS NOT NULL)
)
SELECT instancecode, a.course_id AS course_a, b.course_id AS course_b,
    count(*) AS n_both, a.n_course AS n_a, b.n_course AS n_b,
    count(*) * a.n_learners / (a.n_course * b.n_course) AS lift
FROM completed a JOIN completed b USING (instancecode, user_id)
WHERE a.course_id < b.course_id
GROUP BY instancecode, a.course_id, b.course_id, a.n_course, b.n_course, a.n_learners
HAVING count(*) >= 3
