-- Each key has a first sound row among all live files, and one among those that remain.
WITH files AS (
    SELECT 'checkin_log' AS source_table, source_file FROM checkin_lines
    UNION SELECT 'order_log', source_file FROM order_lines
), withdrawn AS (
    SELECT f.source_table, f.source_file, true AS gone
    FROM files f JOIN files c USING (source_table)
    WHERE ends_with(f.source_file, '.csv') AND c.source_file = left(f.source_file, -4) || ' (1).csv'
    UNION
    SELECT source_table, source_file, true FROM check_control_totals
    WHERE source_table = 'order_log' AND verdict NOT IN ('ok', 'no_footer')
), sound AS (
    SELECT * FROM (
        SELECT 'order_log' AS source_table, row_id, source_file, month, order_id AS key, order_total
        FROM order_lines WHERE complete AND order_id IS NOT NULL
        UNION ALL
        SELECT 'checkin_log', row_id, c.source_file, strftime(ts, '%Y-%m'),
               to_json([c.login, c.user_name, event_time, store_code, c.store_name, store_address,
                        c.city, c.state_code, event_kind, event_note, latitude, longitude])
                   ::VARCHAR,
               NULL
        FROM checkin_lines l JOIN checkin_log c USING (row_id)
        WHERE fault IS NULL AND l.login <> 'TESTERTM'
    ) LEFT JOIN withdrawn USING (source_table, source_file)
), old AS (
    SELECT * FROM sound QUALIFY row_id = min(row_id) OVER (PARTITION BY source_table, key)
), new AS (
    SELECT * FROM sound WHERE gone IS NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY source_table, key)
)
SELECT source_table, o.row_id, o.source_file, o.month,
       if(n.row_id IS NULL, 'removed', 'replaced') AS action, n.row_id AS new_row_id,
       n.source_file AS new_source_file,
       (coalesce(n.order_total, 0) - o.order_total::DECIMAL(28,4))::DECIMAL(28,4) AS value_change
FROM old o LEFT JOIN new n USING (source_table, key)
WHERE o.gone
