-- Live order rows, each with the row that is kept for its number.
SELECT *, CASE WHEN order_id IS NOT NULL AND NOT complete THEN 'missing_required' END AS fault,
       min(row_id) FILTER (complete AND order_id IS NOT NULL)
           OVER (PARTITION BY order_id) AS kept_row_id
FROM order_versions
WHERE is_live(source_file)
