SELECT month, coalesce(n2_id, 'NONE') AS n2_id, count(*) AS due_stores,
       count(*) FILTER (silent) AS silent_due_stores,
       count(DISTINCT rep_id) FILTER (silent) AS silent_reps,
       100 * count(*) FILTER (visited) / due_stores AS pct_adherence,
       100 * count(*) FILTER (visited AND NOT silent) / nullif(due_stores - silent_due_stores, 0)
           AS pct_adherence_users
FROM (
    SELECT *, NOT EXISTS (SELECT 1 FROM ingest_positions r JOIN ingest_checkins e USING (login)
                          WHERE r.rep_id = d.rep_id AND e.month = d.month) AS silent
    FROM stores_due d
)
GROUP BY month, n2_id
