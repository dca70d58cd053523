-- The latest change of every user.
WITH users AS (
    SELECT * FROM source_users
    WHERE instancecode IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY instancecode, user_id ORDER BY change_id DESC) = 1
)
SELECT instancecode, user_id,
    change_id, email, full_name, department, manager_id, is_active, app_version
FROM users
