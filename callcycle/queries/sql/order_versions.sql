-- All order rows, typed, with superseded files and footers.
SELECT *, strftime(issue_date, '%Y-%m') AS month,
       store_id IS NOT NULL AND issue_date IS NOT NULL AND order_total IS NOT NULL AS complete
FROM (
    SELECT as_text(order_no) AS order_id, row_id, source_file, as_code(store_code) AS store_id,
           as_text(store_name) AS store_name, as_day(issue_date) AS issue_date,
           as_day(delivery_date) AS delivery_date, as_day(invoice_date) AS invoice_date,
           as_cased_text(order_status) AS order_status, as_amount(order_total) AS order_total,
           as_amount(quantity) AS quantity, as_amount(gross_total) AS gross_total,
           as_amount(discount_total) AS discount_total, as_text(agent) AS agent,
           as_text(city) AS city, as_text(state_code) AS state_code
    FROM order_log
)
