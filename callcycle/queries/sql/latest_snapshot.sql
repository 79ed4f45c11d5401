SELECT *, CASE WHEN snapshot_date IS NULL THEN 'bad_name'
               WHEN snapshot_date = max(snapshot_date) OVER (PARTITION BY source_table)
               THEN 'current' ELSE 'older' END AS verdict
FROM (
    SELECT source_table, source_file,
           try_strptime(regexp_extract(source_file, '_(\d{8})\.xlsx$', 1), '%Y%m%d')::DATE
               AS snapshot_date,
           count(*) AS n_rows
    FROM (
        SELECT 'org_base' AS source_table, source_file FROM org_base
        UNION ALL SELECT 'store_registry', source_file FROM store_registry
    )
    WHERE is_live(source_file)
    GROUP BY ALL
)
