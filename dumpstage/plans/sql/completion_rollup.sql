-- Completion overall, by region, by instance and by course category.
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
),
labelled AS (
    SELECT coalesce(region_name, 'unknown') AS region, instancecode, user_id, completed_date,
        coalesce(nullif(lower(trim(course_category, ' ')), ''), 'unknown') AS category
    FROM assignments
    LEFT JOIN courses USING (instancecode, course_id)
    LEFT JOIN instances USING (instancecode)
)
SELECT CAST(3 - bit_count(grouping(region, instancecode, category)) AS INTEGER) AS level_no,
    region, instancecode, category,
    count(*) AS n_assignments,
    count(completed_date) AS n_completed,
    count(DISTINCT (instancecode, user_id)) AS n_learners,
    count(completed_date) / count(*) AS completion_rate
FROM labelled
GROUP BY ROLLUP (region, instancecode, category)
HAVING count(*) > 0
