WITH stores AS (
    SELECT *, month IN (SELECT month FROM ingest_sellin_summary) AS billed,
           (SELECT sum(backlog) FROM ingest_sellin_backlog b
            WHERE b.month = p.month AND b.store_id = p.store_id) AS open_orders
    FROM planned_stores p
    LEFT JOIN store_budget USING (month, store_id)
), net AS (
    SELECT month, scope, start_date, end_date, store_id, sum(revenue) AS revenue
    FROM report_periods JOIN ingest_sellin_invoices USING (month)
    WHERE invoice_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT month, scope, start_date, end_date, rep_id, count(*) AS n_stores,
       coalesce(sum(budget), 0)::DECIMAL(28,4) AS budget,
       (coalesce(sum(budget), 0) * target_pct)::DOUBLE / 100 AS target,
       coalesce(sum(revenue) FILTER (billed), 0)::DECIMAL(28,4) AS invoiced,
       coalesce(sum(open_orders) FILTER (billed AND scope = 'month'), 0)::DECIMAL(28,4) AS backlog,
       count(*) FILTER (billed AND revenue > 0) AS invoiced_stores
FROM report_periods
JOIN stores USING (month)
LEFT JOIN net USING (month, scope, start_date, end_date, store_id)
GROUP BY month, scope, start_date, end_date, rep_id, target_pct
