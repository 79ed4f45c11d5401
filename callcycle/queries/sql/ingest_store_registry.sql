SELECT store_id, kept_name AS store_name, count(*) AS n_rows,
       bool_or(r.store_name IS DISTINCT FROM kept_name) AS name_conflict
FROM registry_lines r
WHERE store_id IS NOT NULL
GROUP BY store_id, kept_name
