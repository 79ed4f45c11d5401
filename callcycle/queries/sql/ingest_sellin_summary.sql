SELECT month, store_id, rep_id, as_text(store_name) AS store_name, as_text(banner) AS banner,
       as_text(city) AS city, as_text(n1_label) AS n1_label, as_text(n2_label) AS n2_label,
       as_text(n3_label) AS n3_label, as_text(n4_label) AS n4_label, budget, backlog, revenue,
       revenue_last_year, source_file
FROM sellin_lines
WHERE source_table = 'sellin_summary' AND row_id = kept_row_id
