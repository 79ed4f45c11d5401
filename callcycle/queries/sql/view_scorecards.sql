SELECT view_level, view_code, month, scope, start_date, end_date,
       100 * sum(visited_on_day) / nullif(sum(planned), 0) AS pct_on_day,
       100 * sum(visited_to_date) / nullif(sum(planned), 0) AS pct_adherence,
       100 * sum(with_order) / nullif(sum(planned), 0) AS pct_ordering,
       100 * sum(invoiced)::DOUBLE / nullif(sum(budget), 0) AS pct_budget,
       10000 * sum(invoiced)::DOUBLE / nullif(sum(budget * target_pct), 0) AS pct_target,
       100 * sum(invoiced + backlog)::DOUBLE / nullif(sum(budget), 0) AS pct_with_backlog,
       100 * sum(invoiced_stores) / nullif(sum(c.n_stores), 0) AS pct_stores_invoiced,
       sum(minutes_sum) / nullif(sum(paired_visits), 0) AS mean_minutes,
       sum(budget - invoiced)::DECIMAL(28,4) AS to_go,
       CASE WHEN pct_adherence >= 90 THEN 'green' WHEN pct_adherence >= 60 THEN 'amber'
            WHEN pct_adherence < 60 THEN 'red' END AS adherence_band,
       CASE WHEN round(pct_target, 10) >= 100 THEN 'green'
            WHEN round(pct_target, 10) >= 80 THEN 'amber'
            WHEN pct_target < 80 THEN 'red' END AS target_band
FROM view_roster
JOIN kpi_cube c USING (month, rep_id)
JOIN report_periods USING (month, scope, start_date, end_date)
GROUP BY view_level, view_code, month, scope, start_date, end_date
