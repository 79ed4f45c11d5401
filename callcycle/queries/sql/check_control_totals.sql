SELECT source_table, source_file, measure,
       coalesce(sum(value) FILTER (kind = 'data'), 0)::DECIMAL(28,4) AS row_sum,
       count(*) FILTER (kind = 'total') AS n_footers,
       CASE WHEN n_footers = 1 THEN sum(value) FILTER (kind = 'total') END::DECIMAL(28,4)
           AS footer_value,
       CASE WHEN n_footers = 0 THEN 'no_footer' WHEN n_footers > 1 THEN 'many_footers'
            WHEN footer_value IS NULL THEN 'unreadable'
            WHEN abs(footer_value - row_sum) > 0.05 THEN 'mismatch' ELSE 'ok' END AS verdict
FROM (
    SELECT 'order_log' AS source_table, source_file, if(order_id IS NULL, 'total', 'data') AS kind,
           unnest(['order_total', 'quantity', 'gross_total']) AS measure,
           unnest([order_total, quantity, gross_total]) AS value
    FROM order_lines
    UNION ALL
    SELECT source_table, source_file, kind,
           unnest(['budget', 'backlog', 'revenue', 'revenue_last_year']),
           coalesce(unnest([budget, backlog, revenue, revenue_last_year]), 0)
    FROM sellin_lines
)
WHERE source_table IN ('order_log', 'sellin_summary')
   OR (source_table, measure) IN (('sellin_backlog', 'backlog'), ('sellin_invoices', 'revenue'))
GROUP BY source_table, source_file, measure
