SELECT month, store_id, category, metric, amount, source_file
FROM target_lines
WHERE row_id = kept_row_id
