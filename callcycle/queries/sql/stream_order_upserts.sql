SELECT order_id, row_id, store_id, issue_date, order_status, order_total,
       coalesce(order_status NOT IN ('Cancelado', 'Bloqueado'), true) AS valid,
       first_value(order_status) OVER (PARTITION BY order_id ORDER BY row_id) AS first_status,
       count(*) OVER (PARTITION BY order_id) AS n_versions
FROM order_versions
WHERE complete AND order_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id)
