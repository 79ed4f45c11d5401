-- A dataset is fixed by the set of its reps that have stores in the reported months.
WITH datasets AS (
    SELECT v.age, view_level, folder, count(store_id) AS n_rows,
           list_sort(list_distinct(list(p.rep_id))) AS reps
    FROM (SELECT *, unnest(string_split(n3_ids, ',')) AS n3_id FROM snapshot_views) v
    LEFT JOIN snapshot_chains c USING (age, n3_id)
    LEFT JOIN (SELECT * FROM planned_stores JOIN report_months USING (month)) p
           ON p.rep_id = c.rep_id
    GROUP BY ALL
)
SELECT view_level, folder,
       CASE WHEN o.age IS NULL THEN 'new' WHEN n.age IS NULL THEN 'retired'
            WHEN o.reps = n.reps THEN 'unchanged' ELSE 'replaced' END AS action,
       coalesce(n.n_rows, o.n_rows) AS n_rows
FROM (SELECT * FROM datasets WHERE age = 2) o
FULL JOIN (SELECT * FROM datasets WHERE age = 1) n USING (view_level, folder)
