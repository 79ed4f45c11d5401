SELECT source_table, source_file, count(*) AS rows_read,
       count(*) FILTER (fate = 'repeat') AS repeats, count(*) FILTER (fate = 'test') AS test_rows,
       count(*) FILTER (fate = 'footer') AS footers,
       count(*) FILTER (fate = 'rejected') AS rejected, count(*) FILTER (fate = 'kept') AS kept,
       min(day) FILTER (fate = 'kept') AS first_date, max(day) FILTER (fate = 'kept') AS last_date,
       count(DISTINCT last_day(day)) FILTER (fate = 'kept') AS n_months,
       count(DISTINCT store_id) FILTER (fate = 'kept') AS n_stores,
       CASE WHEN source_table = 'order_log'
            THEN coalesce(sum(order_total) FILTER (fate = 'kept'), 0)
       END::DECIMAL(28,4) AS order_value
FROM feed_lines
GROUP BY source_table, source_file
