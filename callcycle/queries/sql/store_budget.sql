SELECT *, 'targets' AS budget_source
FROM target_rollup
WHERE month IN (SELECT month FROM ingest_sellin_summary)
UNION ALL
SELECT month, store_id, coalesce(budget, 0), 'summary'
FROM ingest_sellin_summary
WHERE month NOT IN (SELECT month FROM target_rollup)
