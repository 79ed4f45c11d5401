WITH stores AS (
    SELECT *, planned_date <= as_of AND tracked AS due,
           unnest(['default', 'lenient', 'checkin_required', 'minimum_stay']) AS rule_set
    FROM planned_stores JOIN report_months USING (month)
), seen AS (
    SELECT month, store_id, rule_set, bool_or(visit_date = planned_date) AS on_day,
           bool_or(visit_date <> planned_date) AS stray
    FROM stores JOIN store_visits USING (month, store_id)
    WHERE visit_date <= as_of
      AND CASE rule_set WHEN 'lenient' THEN true
                        WHEN 'checkin_required' THEN counted AND n_checkins > 0
                        WHEN 'minimum_stay' THEN counted AND minutes >= 1 ELSE counted END
    GROUP BY ALL
), bought AS (
    SELECT month, store_id, rule_set, sum(order_total) AS value
    FROM stores JOIN ingest_orders USING (month, store_id)
    WHERE issue_date <= as_of AND order_status IS DISTINCT FROM 'Cancelado'
      AND (order_status IS DISTINCT FROM 'Bloqueado' OR rule_set = 'lenient')
    GROUP BY ALL
)
SELECT month, rule_set, count(*) FILTER (due) AS planned,
       count(*) FILTER (due AND on_day) AS visited_on_day,
       count(on_day) FILTER (due) AS visited_to_date, count(*) FILTER (tracked AND stray) AS off_day,
       count(value) FILTER (due) AS with_order,
       count(*) FILTER (due AND on_day IS NULL AND value IS NULL) AS no_contact,
       coalesce(sum(value) FILTER (due), 0)::DECIMAL(28,4) AS order_value,
       100 * visited_to_date / nullif(planned, 0) AS pct_adherence
FROM stores
LEFT JOIN seen USING (month, store_id, rule_set)
LEFT JOIN bought USING (month, store_id, rule_set)
GROUP BY month, rule_set
