SELECT month, coalesce(n3_id, 'NONE') AS n3_id, count(*) AS due_stores,
       count(*) FILTER (visited) AS visited_stores,
       100 * visited_stores / due_stores AS pct_adherence
FROM stores_due
GROUP BY month, n3_id
