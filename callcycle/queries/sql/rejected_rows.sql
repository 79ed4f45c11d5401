SELECT source_table, row_id, source_file, coalesce(fault, 'repeated_key') AS reason,
       CASE WHEN fault IS NULL THEN kept_row_id END AS kept_row_id
FROM (
    SELECT source_table, row_id, source_file, fault, kept_row_id FROM sellin_lines
    UNION ALL SELECT 'checkin_log', row_id, source_file, fault, row_id
              FROM checkin_lines WHERE copy_no = 1
    UNION ALL SELECT 'order_log', row_id, source_file, fault, kept_row_id FROM order_lines
    UNION ALL SELECT 'route_plan', row_id, source_file, fault, kept_row_id FROM plan_lines
    UNION ALL SELECT 'rep_positions', row_id, source_file, fault, kept_row_id FROM position_lines
    UNION ALL SELECT 'org_base', row_id, source_file, NULL, kept_row_id FROM org_lines WHERE age = 1
    UNION ALL SELECT 'store_targets', row_id, source_file, fault, kept_row_id FROM target_lines
    UNION ALL SELECT 'store_registry', row_id, source_file,
                     CASE WHEN store_id IS NULL THEN 'missing_required' END,
                     CASE WHEN store_name IS DISTINCT FROM kept_name THEN kept_row_id END
              FROM registry_lines
)
WHERE fault IS NOT NULL OR row_id <> kept_row_id
