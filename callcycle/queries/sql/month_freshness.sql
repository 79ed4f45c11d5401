SELECT month, max(modified_at) AS newest_file,
       max(day) FILTER (source_table = 'checkin_log') AS last_event_date,
       max(day) FILTER (source_table = 'order_log') AS last_order_date,
       (SELECT max(invoice_date) FROM ingest_sellin_invoices i WHERE i.month = k.month)
           AS last_invoice_date
FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM feed_lines WHERE fate = 'kept') k
LEFT JOIN (SELECT * FROM file_listing QUALIFY listed_at = max(listed_at) OVER ())
       ON file_path = source_file
GROUP BY month
