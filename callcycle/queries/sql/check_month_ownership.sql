SELECT source_table, source_file, month, finding, n_rows
FROM (
    SELECT *, unnest([if(n_files > 1, 'shared_month', NULL),
                      if(n_months > 1 AND source_table = 'route_plan', 'mixed_months', NULL)])
                  AS finding
    FROM (
        SELECT source_table, source_file, month, count(*) AS n_rows,
               count(*) OVER (PARTITION BY source_table, split_part(source_file, '/', 1), month)
                   AS n_files,
               count(*) OVER (PARTITION BY source_table, source_file) AS n_months
        FROM (
            SELECT source_table, source_file, strftime(day, '%Y-%m') AS month
            FROM feed_lines WHERE fate <> 'footer'
            UNION ALL SELECT 'store_targets', source_file, month FROM target_lines
        )
        WHERE month IS NOT NULL
        GROUP BY source_table, source_file, month
    )
)
WHERE finding IS NOT NULL
