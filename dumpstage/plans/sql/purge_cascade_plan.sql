-- Every relation at or below each root table, with the fewest links between them.
WITH RECURSIVE roots AS (
    SELECT relation_id, table_name FROM catalog_tables
    WHERE kind IN ('r', 'p', '') AND partition_bound IS NULL
        AND schema_name NOT IN ('pg_catalog', 'information_schema')
        AND NOT starts_with(schema_name, 'pg_toast')
        AND relation_id NOT IN (SELECT child_id FROM catalog_inherits)
),
reached(root_id, relation_id, depth) USING KEY (root_id, relation_id) AS (
    SELECT relation_id, relation_id, 0 FROM roots
    UNION ALL
    SELECT DISTINCT r.root_id, i.child_id, r.depth + 1
    FROM reached r JOIN catalog_inherits i ON i.parent_id = r.relation_id
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reached known
        WHERE known.root_id = r.root_id AND known.relation_id = i.child_id)
)
SELECT r.root_id, r.relation_id, roots.table_name AS root_name, t.table_name, r.depth
FROM reached r
JOIN roots ON roots.relation_id = r.root_id
LEFT JOIN catalog_tables t ON t.relation_id = r.relation_id
