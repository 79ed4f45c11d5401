WITH hours AS (
    SELECT month, scope, start_date, end_date, rep_id, sum(paired_visits)::BIGINT AS paired_visits,
           sum(minutes_sum) AS minutes_sum
    FROM report_periods JOIN rep_workday ON work_date BETWEEN start_date AND end_date
    GROUP BY ALL
), routes AS (
    SELECT month, scope, start_date, end_date, rep_id, planned, visited_on_day, off_day,
           visited_to_date, with_order, visit_and_order, no_contact,
           order_value::DECIMAL(28,4) AS order_value, phone_planned, phone_with_order,
           phone_value::DECIMAL(28,4) AS phone_value
    FROM rep_kpis
    WHERE family = 'periods'
)
SELECT month, scope, start_date, end_date, rep_id,
       coalesce(COLUMNS(* EXCLUDE (month, scope, start_date, end_date, rep_id)), 0)
FROM (
    SELECT * FROM routes
    FULL JOIN hours USING (month, scope, start_date, end_date, rep_id)
    FULL JOIN sellin_kpis USING (month, scope, start_date, end_date, rep_id)
)
