WITH files AS (
    SELECT split_part(file_path, '/', 1) AS branch, l.*, file_status
    FROM listed_files l JOIN source_changes USING (file_path)
    WHERE age = 1
)
SELECT branch, source_kind, count(file_path) AS n_files,
       count(*) FILTER (file_status IN ('added', 'changed')) AS n_changed,
       max(modified_at) AS newest_file, epoch(max(listed_at) - newest_file) / 3600 AS age_hours,
       CASE WHEN n_files = 0 THEN 'missing'
            WHEN source_kind <> 'plan' AND age_hours > 36 THEN 'stale' ELSE 'ok' END AS verdict
FROM (
    SELECT DISTINCT branch, unnest(['plan', 'checkins', 'orders']) AS source_kind
    FROM files WHERE branch <> 'shared'
)
LEFT JOIN files USING (branch, source_kind)
GROUP BY branch, source_kind
