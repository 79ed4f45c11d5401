WITH old AS (
    SELECT *, split_part(source_file, '/', 1) AS branch
    FROM order_versions
    WHERE NOT is_live(source_file) AND complete AND order_id IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id)
), delivered AS (
    SELECT *, split_part(source_file, '/', 1) AS branch FROM ingest_orders
), final AS (
    SELECT * FROM delivered
    UNION ALL BY NAME SELECT * FROM old ANTI JOIN delivered USING (branch, month)
)
SELECT branch, month, count(*) FILTER (o.row_id IS NULL) AS inserted,
       count(o.row_id + n.row_id) FILTER (
           (o.store_id, o.issue_date, o.order_status, o.order_total, o.quantity) IS DISTINCT FROM
           (n.store_id, n.issue_date, n.order_status, n.order_total, n.quantity)) AS updated,
       count(*) FILTER (n.row_id IS NULL) AS deleted,
       count(n.row_id) - inserted - updated AS unchanged, count(n.row_id) AS n_orders,
       sum(n.order_total)::DECIMAL(28,4) AS order_value
FROM old o
FULL JOIN final n USING (branch, month, order_id)
GROUP BY branch, month
