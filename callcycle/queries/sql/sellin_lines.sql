-- Live rows of the three billing exports, typed, each with the row that is kept for its key.
SELECT *, min(row_id) FILTER (kind = 'data' AND complete)
              OVER (PARTITION BY source_table, month, row_key) AS kept_row_id,
       CASE WHEN kind = 'stray' THEN 'stray_row'
            WHEN kind = 'data' AND NOT complete THEN 'missing_required' END AS fault
FROM (
    SELECT *, trimmed(year_month) AS first_cell,
           CASE WHEN regexp_full_match(first_cell, '\d{4}/\d{2}') THEN 'data'
                WHEN first_cell = 'Total' THEN 'total'
                WHEN starts_with(first_cell, 'Filtros aplicados') THEN 'note'
                WHEN coalesce(year_month, store_code, store_name, banner, city, n1_label, n2_label,
                              n3_label, n4_label, order_no) IS NULL
                     AND coalesce(budget, backlog, revenue, revenue_last_year) IS NULL
                     AND coalesce(order_date, invoice_date) IS NULL THEN 'blank'
                ELSE 'stray' END AS kind,
           CASE WHEN kind = 'data' THEN replace(first_cell, '/', '-') END AS month,
           as_code(store_code) AS store_id, as_text(order_no) AS order_id,
           nullif(regexp_extract(as_text(n4_label), '\((\d+)\)$', 1), '') AS rep_id,
           CASE source_table WHEN 'sellin_summary' THEN store_id
                             WHEN 'sellin_backlog' THEN order_id
                             ELSE order_id || ' ' || invoice_date END AS row_key,
           row_key IS NOT NULL AND store_id IS NOT NULL
               AND (rep_id IS NOT NULL OR order_date IS NOT NULL) AS complete
    FROM (
        SELECT 'sellin_summary' AS source_table, * FROM sellin_summary
        UNION ALL BY NAME SELECT 'sellin_backlog' AS source_table, * FROM sellin_backlog
        UNION ALL BY NAME SELECT 'sellin_invoices' AS source_table, * FROM sellin_invoices
    )
    WHERE is_live(source_file)
)
