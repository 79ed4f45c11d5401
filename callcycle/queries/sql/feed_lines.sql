-- Every live check-in, order and plan row with what became of it.
SELECT 'checkin_log' AS source_table, source_file, ts::DATE AS day, store_id,
       NULL::DECIMAL(18,4) AS order_total,
       CASE WHEN copy_no > 1 THEN 'repeat' WHEN fault IS NOT NULL THEN 'rejected'
            WHEN login = 'TESTERTM' THEN 'test' ELSE 'kept' END AS fate
FROM checkin_lines
UNION ALL
SELECT 'order_log', source_file, issue_date, store_id, order_total,
       CASE WHEN order_id IS NULL THEN 'footer' WHEN row_id = kept_row_id THEN 'kept'
            ELSE 'rejected' END
FROM order_lines
UNION ALL
SELECT 'route_plan', source_file, planned_date, store_id, NULL,
       CASE WHEN row_id = kept_row_id THEN 'kept' ELSE 'rejected' END
FROM plan_lines
