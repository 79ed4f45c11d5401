SELECT file_path, source_kind,
       CASE file_status WHEN 'removed' THEN 'dropped' WHEN 'unchanged' THEN 'reused'
                        ELSE 'read' END AS action,
       count(row_id) FILTER (file_status <> 'removed') AS staged_rows
FROM source_changes
LEFT JOIN (
    SELECT source_file AS file_path, 'checkins' AS source_kind, row_id FROM checkin_log
    UNION ALL SELECT source_file, 'orders', row_id FROM order_log
    UNION ALL SELECT source_file, 'plan', row_id FROM route_plan
) USING (file_path, source_kind)
WHERE source_kind IN ('checkins', 'orders', 'plan')
GROUP BY ALL
