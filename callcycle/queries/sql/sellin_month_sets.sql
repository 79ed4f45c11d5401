WITH exports AS (
    SELECT regexp_replace(source_file, '/?[^/]*$', '') AS folder, source_table,
           list_sort(list_distinct(list(month))) AS months,
           list_sort(list_distinct(list(if(kind = 'note', first_cell, NULL)))) AS notes
    FROM sellin_lines
    GROUP BY ALL
), folders AS (
    SELECT folder, split_part(folder, '/', -1) AS name, count(*)::INT AS n_exports,
           list_sort(list_distinct(flatten(list(months)))) AS all_months,
           count(DISTINCT months) AS month_sets, count(DISTINCT notes) AS note_sets
    FROM exports
    GROUP BY folder
)
SELECT f.folder, regexp_full_match(f.name, '\d{4}-\d{2}') AS closed, f.n_exports,
       coalesce(array_to_string(f.all_months, ','), '') AS months,
       CASE WHEN f.n_exports < 3 THEN 'incomplete'
            WHEN closed AND f.all_months <> [f.name] THEN 'wrong_month'
            WHEN NOT closed AND len(f.all_months) <> 1 THEN 'wrong_month'
            WHEN closed AND list_contains(p.all_months, f.name) THEN 'also_in_root'
            WHEN f.month_sets > 1 THEN 'months_differ'
            WHEN f.note_sets > 1 THEN 'filters_differ' ELSE 'ok' END AS verdict
FROM folders f
LEFT JOIN folders p ON p.folder = regexp_replace(f.folder, '/?[^/]*$', '')
