-- Completion by region and by the version that was live at the time of assignment.
WITH assignments AS (
    SELECT * FROM source_assignments
    WHERE instancecode IS NOT NULL AND user_id IS NOT NULL
        AND course_id IS NOT NULL AND assigned_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instancecode, user_id, course_id, assigned_date ORDER BY change_id DESC) = 1
),
deployments AS (
    SELECT instancecode, deployed_at, max(app_version) AS deployed FROM rollouts GROUP BY ALL
)
SELECT coalesce(region_name, 'unknown') AS region,
    coalesce(deployed, 'unknown') AS deployed_version,
    count(*) AS n_assignments,
    count(completed_date) AS n_completed,
    count(completed_date) / count(*) AS completion_rate
FROM assignments a
ASOF LEFT JOIN deployments d ON a.instancecode = d.instancecode AND assigned_date >= deployed_at
LEFT JOIN instances i ON a.instancecode = i.instancecode
GROUP BY ALL
