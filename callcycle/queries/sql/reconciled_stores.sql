-- Summary and plan side by side, in the months that both have.
SELECT month, store_id, p.rep_id AS plan_rep_id, s.rep_id AS summary_rep_id, revenue, budget
FROM ingest_sellin_summary s
FULL JOIN planned_stores p USING (month, store_id)
WHERE month IN (SELECT month FROM ingest_sellin_summary INTERSECT SELECT month FROM planned_stores)
