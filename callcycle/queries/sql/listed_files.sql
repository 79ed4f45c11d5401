-- Both listings without lock files and superseded paths; age is 1 for the latest.
SELECT *
FROM (SELECT *, dense_rank() OVER (ORDER BY listed_at DESC) AS age FROM file_listing)
WHERE is_live(file_path) AND NOT starts_with(split_part(file_path, '/', -1), '~$')
