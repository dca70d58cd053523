-- Distinct assignment changes, completions and their mean score, by region and day.
SELECT coalesce(region_name, 'unknown') AS region,
    CAST(changed_at AS DATE) AS calendar_day,
    count(*) AS n_changes,
    count(completed_date) AS n_completions,
    avg(score) FILTER (WHERE completed_date IS NOT NULL AND score BETWEEN 0 AND 100) AS avg_score
FROM (SELECT DISTINCT * FROM source_assignments) LEFT JOIN instances USING (instancecode)
GROUP BY ALL
