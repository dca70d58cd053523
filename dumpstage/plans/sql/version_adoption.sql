-- Each version's monthly share of the changes of a region.
WITH changes AS (
    SELECT DISTINCT change_id, instancecode, app_version, changed_at FROM source_users
    UNION ALL
    SELECT DISTINCT change_id, instancecode, app_version, changed_at FROM source_courses
    UNION ALL
    SELECT DISTINCT change_id, instancecode, app_version, changed_at FROM source_assignments
),
counted AS (
    SELECT coalesce(region_name, 'unknown') AS region,
        CAST(date_trunc('month', changed_at) AS DATE) AS month_start,
        app_version,
        count(*) AS n_changes,
        count(DISTINCT instancecode) AS n_instances
    FROM changes LEFT JOIN instances USING (instancecode)
    GROUP BY ALL
)
SELECT *, n_changes / sum(n_changes) OVER (PARTITION BY region, month_start) AS change_share
FROM counted
