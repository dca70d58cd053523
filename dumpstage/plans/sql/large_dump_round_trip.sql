-- The assignment feed as it reads after a trip through Latin-1 dumps.
SELECT
    coalesce(nullif(regexp_replace(lower(app_version), '[^a-z0-9]', '', 'g'), ''), 'none')
        AS version,
    regexp_replace(regexp_replace(instancecode, '\r\n?', chr(10), 'g'), '[^\x00-\xff]', '?', 'g')
        AS instancecode,
    regexp_replace(regexp_replace(user_id, '\r\n?', chr(10), 'g'), '[^\x00-\xff]', '?', 'g')
        AS user_id,
    regexp_replace(regexp_replace(course_id, '\r\n?', chr(10), 'g'), '[^\x00-\xff]', '?', 'g')
        AS course_id,
    CASE WHEN year(assigned_date) BETWEEN 1 AND 9999 THEN assigned_date END AS assigned_date,
    CASE WHEN year(completed_date) BETWEEN 1 AND 9999 THEN completed_date END AS completed_date,
    CASE WHEN year(due_date) BETWEEN 1 AND 9999 THEN due_date END AS due_date,
    regexp_replace(regexp_replace(status, '\r\n?', chr(10), 'g'), '[^\x00-\xff]', '?', 'g')
        AS status,
    CASE WHEN isfinite(score) THEN score END AS score
FROM source_assignments
