-- The names of the user tables that inherit from no table.
WITH roots AS (
    SELECT relation_id, table_name FROM catalog_tables
    WHERE kind IN ('r', 'p', '') AND partition_bound IS NULL
        AND schema_name NOT IN ('pg_catalog', 'information_schema')
        AND NOT starts_with(schema_name, 'pg_toast')
        AND relation_id NOT IN (SELECT child_id FROM catalog_inherits)
)
SELECT table_name, count(*) AS n_relations FROM roots GROUP BY table_name
