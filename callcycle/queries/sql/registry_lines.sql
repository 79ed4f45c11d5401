-- Typed rows of the latest registry, each with the row and name that are kept for its store.
SELECT *, first_value(row_id) OVER store AS kept_row_id,
       first_value(store_name) OVER store AS kept_name
FROM (
    SELECT row_id, source_file, as_code(store_code) AS store_id, as_text(store_name) AS store_name
    FROM store_registry
    JOIN latest_snapshot USING (source_file)
    WHERE source_table = 'store_registry' AND verdict = 'current'
)
WINDOW store AS (PARTITION BY store_id ORDER BY row_id)
