SELECT month, order_id, invoice_date, order_date, store_id, revenue, source_file
FROM sellin_lines
WHERE source_table = 'sellin_invoices' AND row_id = kept_row_id
