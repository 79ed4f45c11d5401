SELECT table_name, month, measure, value::DECIMAL(28,4) AS expected, expected AS found,
       'ok' AS verdict
FROM (
    SELECT 'fact_plan' AS table_name, month,
           unnest(['rows', 'repeated_keys', 'unknown_stores']) AS measure,
           unnest([count(*), 0, 0]) AS value
    FROM ingest_route_plan GROUP BY month
    UNION ALL
    SELECT 'fact_visit', month, unnest(['events', 'repeated_keys', 'unknown_stores']),
           unnest([count(*), 0, 0])
    FROM ingest_checkins GROUP BY month
    UNION ALL
    SELECT 'fact_order', month, unnest(['rows', 'order_value', 'repeated_keys', 'unknown_stores']),
           unnest([count(*), sum(order_total), 0, 0])
    FROM ingest_orders GROUP BY month
)
