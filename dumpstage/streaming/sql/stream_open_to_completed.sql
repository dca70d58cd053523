-- Every opening of an assignment with each later completion within 30 days.
WITH changes AS (SELECT DISTINCT * FROM source_assignments)
SELECT o.change_id AS open_change_id, d.change_id AS done_change_id,
    instancecode, user_id, course_id,
    (epoch_us(d.changed_at) - epoch_us(o.changed_at)) // 1000000 AS elapsed_seconds
FROM changes o JOIN changes d USING (instancecode, user_id, course_id, assigned_date)
WHERE o.completed_date IS NULL AND d.completed_date IS NOT NULL AND d.change_id > o.change_id
    AND d.changed_at BETWEEN o.changed_at AND o.changed_at + INTERVAL 720 HOUR
