-- Each store's revenue target per month.
SELECT month, store_id, sum(amount)::DECIMAL(28,4) AS budget
FROM ingest_targets
WHERE metric = 'revenue'
GROUP BY ALL
