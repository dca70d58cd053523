-- The periods over which a user's mail address, department, manager and activity stay the same.
WITH changes AS (
    SELECT DISTINCT * FROM source_users WHERE instancecode IS NOT NULL AND user_id IS NOT NULL
),
starts AS (
    SELECT * FROM changes
    WINDOW w AS (PARTITION BY instancecode, user_id ORDER BY change_id)
    QUALIFY row_number() OVER w = 1
        OR email IS DISTINCT FROM lag(email) OVER w
        OR department IS DISTINCT FROM lag(department) OVER w
        OR manager_id IS DISTINCT FROM lag(manager_id) OVER w
        OR is_active IS DISTINCT FROM lag(is_active) OVER w
)
SELECT instancecode, user_id, CAST(row_number() OVER w AS INTEGER) AS period_no,
    email, department, manager_id, is_active,
    changed_at AS valid_from,
    lead(changed_at) OVER w AS valid_to,
    lead(change_id) OVER w IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY instancecode, user_id ORDER BY change_id)
