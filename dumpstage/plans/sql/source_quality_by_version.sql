-- Repeated and faulty assignment changes by instance and version.
SELECT instancecode, app_version,
    count(*) AS n_rows,
    count(DISTINCT change_id) AS n_changes,
    count(DISTINCT change_id) FILTER (
        WHERE instancecode IS NULL OR user_id IS NULL OR course_id IS NULL OR assigned_date IS NULL
    ) AS n_null_key,
    count(DISTINCT change_id) FILTER (WHERE completed_date < assigned_date) AS n_backwards,
    count(DISTINCT change_id) FILTER (
        WHERE status IS NULL
            OR lower(trim(status, ' ')) NOT IN ('assigned', 'in progress', 'paused', 'completed')
    ) AS n_bad_status,
    count(DISTINCT change_id) FILTER (
        WHERE completed_date IS NOT NULL AND score IS NULL
    ) AS n_unscored
FROM source_assignments
GROUP BY instancecode, app_version
