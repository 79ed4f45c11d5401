WITH activity AS (
    SELECT *, store_id IN (SELECT store_id FROM planned_stores) AS on_plan,
           month IN (SELECT month FROM planned_stores) AS month_planned
    FROM (
        SELECT 'checkins' AS feed, store_id, month FROM ingest_checkins
        UNION ALL SELECT 'orders', store_id, month FROM ingest_orders
    )
)
SELECT feed, count(DISTINCT store_id) AS n_stores,
       count(DISTINCT store_id) FILTER (on_plan) AS stores_on_plan,
       count(DISTINCT store_id) FILTER (NOT on_plan) AS stores_off_plan,
       count(*) FILTER (on_plan) AS rows_on_plan, count(*) FILTER (NOT on_plan) AS rows_off_plan,
       (SELECT count(DISTINCT store_id) FROM planned_stores) - stores_on_plan
           AS planned_without_activity,
       coalesce(string_agg(DISTINCT month, ',' ORDER BY month) FILTER (NOT month_planned), '')
           AS months_without_plan
FROM (SELECT unnest(['checkins', 'orders']) AS feed)
LEFT JOIN activity USING (feed)
GROUP BY feed
