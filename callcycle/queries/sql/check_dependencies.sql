SELECT rule, file_scope, code, count(*) AS n_values
FROM (
    SELECT 'rep_name' AS rule, source_file AS file_scope, rep_id AS code, rep_name AS value
    FROM ingest_route_plan
    UNION SELECT 'supervisor', source_file, rep_id, supervisor FROM ingest_route_plan
    UNION SELECT 'n1_name', 'ALL', n1_id, n1_name FROM ingest_org_base
    UNION SELECT 'n2_name', 'ALL', n2_id, n2_name FROM ingest_org_base
    UNION SELECT 'n3_name', 'ALL', n3_id, n3_name FROM ingest_org_base
    UNION SELECT 'n4_name', 'ALL', n4_id, n4_name FROM ingest_org_base
    UNION SELECT 'store_name', 'ALL', store_id, store_name FROM registry_lines
)
WHERE code IS NOT NULL AND (value IS NOT NULL OR rule = 'store_name')
GROUP BY ALL
HAVING count(*) > 1
