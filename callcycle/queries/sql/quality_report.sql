SELECT unnest(['visits', 'counted_visits', 'checkout_only', 'multi_checkin', 'median_minutes',
               'mean_minutes']) AS metric,
       unnest([count(*), count(*) FILTER (counted), count(*) FILTER (n_checkins = 0),
               count(*) FILTER (n_checkins >= 2), median(minutes), avg(minutes)]) AS metric_value
FROM store_visits
UNION ALL
SELECT reason, count(login)
FROM (SELECT unnest(['unpaired', 'short', 'long', 'off_plan', 'non_business_day', 'other_rep'])
                 AS reason)
LEFT JOIN visit_exceptions USING (reason)
GROUP BY reason
UNION ALL SELECT 'untracked_visits', count(*) FROM fact_visit WHERE NOT tracked
UNION ALL SELECT 'unmapped_logins', count(*) FROM unmapped_logins
UNION ALL SELECT 'orders_outside_window', count(*) FROM orders_outside_window
UNION ALL SELECT 'reps_without_checkins', count(*) FROM dim_rep WHERE NOT uses_app
UNION ALL SELECT 'plan_orders', count(*) FROM fact_order WHERE on_plan
UNION ALL SELECT 'excluded_orders', count(*) FROM fact_order WHERE on_plan AND NOT valid
UNION ALL SELECT 'tracked_stores', count(*) FROM store_month WHERE tracked
UNION ALL SELECT 'untracked_stores', count(*) FROM store_month WHERE NOT tracked
UNION ALL
SELECT 'status_' || store_status, count(store_id)
FROM (SELECT unnest([0, 1, 2, 3]) AS store_status)
LEFT JOIN store_month USING (store_status)
GROUP BY store_status
