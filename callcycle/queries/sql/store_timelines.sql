SELECT month, store_id, kind,
       row_number() OVER (PARTITION BY month, store_id, kind ORDER BY day, login) AS entry_no,
       day(day)::INT AS day_of_month, n_records, minutes, round(amount, 2)::DECIMAL(28,2) AS amount
FROM (
    SELECT month, store_id, 'visit' AS kind, visit_date AS day, login, n_checkins AS n_records,
           ((round(minutes * 60)::BIGINT + 3) // 6 * 0.1)::DECIMAL(10,1) AS minutes
    FROM store_visits WHERE counted
    UNION ALL BY NAME
    SELECT month, store_id, 'order' AS kind, issue_date AS day, count(*) AS n_records,
           sum(order_total) AS amount
    FROM fact_order WHERE valid GROUP BY ALL
    UNION ALL BY NAME
    SELECT month, store_id, 'invoice' AS kind, invoice_date AS day, count(*) AS n_records,
           coalesce(sum(revenue), 0) AS amount
    FROM ingest_sellin_invoices WHERE strftime(invoice_date, '%Y-%m') = month GROUP BY ALL
)
JOIN planned_stores USING (month, store_id)
