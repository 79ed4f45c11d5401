SELECT order_id, row_id, source_file, month, store_id, store_name, issue_date, delivery_date,
       invoice_date, order_status, order_total, quantity, gross_total, discount_total, agent, city,
       state_code
FROM order_lines
WHERE row_id = kept_row_id
