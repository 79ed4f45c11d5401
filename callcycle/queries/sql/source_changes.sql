SELECT file_path, coalesce(n.source_kind, o.source_kind) AS source_kind,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed'
            WHEN o.size_bytes <> n.size_bytes OR o.modified_at <> n.modified_at
                 OR o.content_hash IS DISTINCT FROM n.content_hash THEN 'changed'
            ELSE 'unchanged' END AS file_status,
       o.size_bytes AS old_size, n.size_bytes AS new_size
FROM (SELECT * FROM listed_files WHERE age = 2) o
FULL JOIN (SELECT * FROM listed_files WHERE age = 1) n USING (file_path)
