-- Each position's chain under the latest hierarchy (age 1) and the one before (age 2).
WITH candidates AS (
    SELECT DISTINCT age, n4_id AS rep_id, n1_id, n2_id, n3_id, planned
    FROM (
        SELECT *, EXISTS (SELECT 1 FROM planned_stores p
                          WHERE p.store_id = b.store_id AND p.rep_id = b.n4_id) AS planned
        FROM org_snapshots b
    )
    QUALIFY planned = max(planned) OVER (PARTITION BY age, n4_id)
), chains AS (
    SELECT age, rep_id,
           CASE max(planned) WHEN true THEN 'plan' WHEN false THEN 'base' ELSE 'none' END AS basis,
           count(planned) AS n_chains, if(n_chains = 1, max(n1_id), NULL) AS n1_id,
           if(n_chains = 1, max(n2_id), NULL) AS n2_id, if(n_chains = 1, max(n3_id), NULL) AS n3_id
    FROM (SELECT rep_id, unnest([1, 2]) AS age FROM ingest_positions)
    LEFT JOIN candidates USING (age, rep_id)
    GROUP BY age, rep_id
)
SELECT c.*,
       (SELECT first(n1_name ORDER BY row_id) FROM org_snapshots b
        WHERE b.age = c.age AND b.n1_id = c.n1_id) AS n1_name,
       (SELECT first(n2_name ORDER BY row_id) FROM org_snapshots b
        WHERE b.age = c.age AND b.n2_id = c.n2_id) AS n2_name,
       (SELECT first(n3_name ORDER BY row_id) FROM org_snapshots b
        WHERE b.age = c.age AND b.n3_id = c.n3_id) AS n3_name,
       (SELECT first(n4_name ORDER BY row_id) FROM org_snapshots b
        WHERE b.age = c.age AND b.n4_id = c.rep_id) AS n4_name
FROM chains c
