WITH bands AS (
    SELECT i.month, store_id, week_name, sum(revenue) AS revenue,
           sum(sum(revenue)) OVER (PARTITION BY i.month, store_id) AS total
    FROM ingest_sellin_invoices i
    JOIN planned_stores USING (month, store_id)
    JOIN report_months USING (month)
    JOIN dim_calendar c ON c.month = i.month AND cal_date = invoice_date
    WHERE closed
    GROUP BY i.month, store_id, week_name
), cases AS (
    SELECT DISTINCT month, store_id, total FROM bands WHERE total <> 0
)
SELECT week_name, configured_pct,
       100 * coalesce(sum(revenue::DOUBLE * total), 0)
           / (SELECT sum(total::DOUBLE * total) FROM cases) AS fitted_pct,
       (SELECT count(*) FROM cases) AS n_cases
FROM (SELECT unnest(['S1', 'S2', 'S3', 'S4']) AS week_name, unnest([30, 30, 20, 20]) AS configured_pct)
LEFT JOIN bands USING (week_name)
GROUP BY week_name, configured_pct
