-- Open courses whose learner has not completed all direct and indirect prerequisites.
WITH RECURSIVE assignments AS (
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
chains(instancecode, course_id, visited, next_id) AS (
    SELECT instancecode, course_id, [course_id], prerequisite_id FROM courses
    UNION ALL
    SELECT k.instancecode, k.course_id, list_append(k.visited, c.course_id), c.prerequisite_id
    FROM chains k JOIN courses c ON c.instancecode = k.instancecode AND c.course_id = k.next_id
    WHERE NOT list_contains(k.visited, c.course_id)
),
required AS (
    SELECT instancecode, course_id, visited[-1] AS required_id, len(visited) AS n_visited
    FROM chains WHERE len(visited) > 1
),
pending AS (
    SELECT DISTINCT instancecode, user_id, course_id FROM assignments WHERE completed_date IS NULL
),
done AS (
    SELECT DISTINCT instancecode, user_id, course_id AS required_id, true AS is_done
    FROM assignments WHERE completed_date IS NOT NULL
)
SELECT instancecode, user_id, course_id,
    count(*) AS n_required,
    count(*) FILTER (WHERE is_done IS NULL) AS n_missing,
    arg_max(required_id, n_visited) FILTER (WHERE is_done IS NULL) AS start_course_id
FROM pending
JOIN required USING (instancecode, course_id)
LEFT JOIN done USING (instancecode, user_id, required_id)
GROUP BY instancecode, user_id, course_id
HAVING n_missing > 0
