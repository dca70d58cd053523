-- Head count, depth and open training below every manager.
WITH RECURSIVE assignments AS (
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
lines(instancecode, boss, report, n_links) AS (
    SELECT instancecode, user_id, user_id, 0 FROM users
    UNION ALL
    SELECT l.instancecode, l.boss, u.user_id, l.n_links + 1
    FROM lines l JOIN users u ON u.instancecode = l.instancecode AND u.manager_id = l.report
    WHERE u.user_id <> l.boss
),
open_training AS (
    SELECT instancecode, user_id AS report, count(*) AS n
    FROM assignments WHERE completed_date IS NULL GROUP BY ALL
)
SELECT instancecode, boss AS user_id,
    count(*) FILTER (WHERE n_links = 1) AS n_direct,
    count(*) AS n_reports,
    max(n_links) AS n_levels,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS n_open
FROM lines LEFT JOIN open_training USING (instancecode, report)
WHERE n_links > 0
GROUP BY instancecode, boss
