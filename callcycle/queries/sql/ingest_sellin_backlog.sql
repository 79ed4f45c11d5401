SELECT month, order_id, order_date, store_id, backlog, source_file
FROM sellin_lines
WHERE source_table = 'sellin_backlog' AND row_id = kept_row_id
