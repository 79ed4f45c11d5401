-- Typed rows of every hierarchy snapshot; age is 1 for the latest.
SELECT *, min(row_id) OVER (PARTITION BY age, store_id) AS kept_row_id
FROM (
    SELECT dense_rank() OVER (ORDER BY snapshot_date DESC) AS age, row_id, source_file,
           as_code(store_code) AS store_id,
           [{'id': as_code(n1_code), 'name': as_text(n1_name)},
            {'id': as_code(n2_code), 'name': as_text(n2_name)},
            {'id': as_code(n3_code), 'name': as_text(n3_name)},
            {'id': as_code(n4_code), 'name': as_text(n4_name)}] AS levels
    FROM org_base
    JOIN latest_snapshot USING (source_file)
    WHERE source_table = 'org_base' AND snapshot_date IS NOT NULL
)
WHERE store_id IS NOT NULL
