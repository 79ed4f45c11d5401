SELECT month, week_name, [30, 30, 20, 20][week_name[2]::INT] AS weight_pct,
       [30, 60, 80, 100][week_name[2]::INT]::BIGINT AS cumulative_pct, count(store_id) AS n_stores,
       100 * n_stores / sum(count(store_id)) OVER (PARTITION BY month) AS pct_stores
FROM dim_calendar
LEFT JOIN (SELECT planned_date AS cal_date, store_id FROM ingest_route_plan) USING (cal_date)
GROUP BY month, week_name
