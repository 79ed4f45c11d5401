SELECT table_name, month, count(*) AS n_rows, sum(events)::BIGINT AS n_events,
       sum(order_total)::DECIMAL(28,4) AS order_value
FROM (
    SELECT 'fact_visit' AS table_name, month, n_checkins + n_checkouts AS events FROM store_visits
    UNION ALL BY NAME SELECT 'fact_order' AS table_name, month, order_total FROM fact_order
    UNION ALL BY NAME SELECT 'fact_plan' AS table_name, month FROM fact_plan
    UNION ALL BY NAME SELECT 'dim_calendar' AS table_name, month FROM dim_calendar
    UNION ALL BY NAME SELECT 'store_month' AS table_name, month FROM store_month
    UNION ALL BY NAME SELECT 'rep_daily' AS table_name, month FROM rep_daily
)
GROUP BY ALL
UNION ALL SELECT 'dim_store', 'ALL', count(*), NULL, NULL FROM dim_store
UNION ALL SELECT 'dim_rep', 'ALL', count(*), NULL, NULL FROM dim_rep
UNION ALL SELECT 'dim_view', 'ALL', count(*), NULL, NULL FROM dim_view
