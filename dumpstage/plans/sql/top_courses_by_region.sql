-- The five most completed courses of each region and quarter.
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
completions AS (
    SELECT coalesce(region_name, 'unknown') AS region,
        CAST(date_trunc('quarter', completed_date) AS DATE) AS quarter_start,
        instancecode, course_id, count(*) AS n_completed
    FROM assignments LEFT JOIN instances USING (instancecode)
    WHERE completed_date IS NOT NULL
    GROUP BY ALL
)
SELECT region, quarter_start,
    CAST(row_number() OVER (
        PARTITION BY region, quarter_start ORDER BY n_completed DESC, instancecode, course_id
    ) AS INTEGER) AS rank_no,
    instancecode, course_id, course_name, n_completed
FROM completions LEFT JOIN courses USING (instancecode, course_id)
QUALIFY rank_no <= 5
