SELECT file_path, source_kind, octet_length(file_bytes) AS size_bytes, modified_at,
       md5(file_bytes) AS content_md5
FROM inbox_files
WHERE len(string_split(file_path, '/')) = 3
  AND NOT starts_with(split_part(file_path, '/', 3), '~$')
  AND (source_kind IN ('checkins', 'orders') AND suffix(file_path, '.csv')
       OR source_kind IN ('plan', 'positions', 'targets') AND suffix(file_path, '.xlsx')
       OR source_kind = 'targets' AND suffix(file_path, '.xlsm'))
