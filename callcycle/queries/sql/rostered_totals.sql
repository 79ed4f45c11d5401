-- Each rostered rep's month-scope cube row on the month's total date.
SELECT view_level, view_code, month, rep_id, 1 AS n_reps, c.n_stores, planned, visited_on_day,
       off_day, visited_to_date, with_order, visit_and_order, no_contact, phone_planned,
       phone_with_order, paired_visits, budget, target, invoiced, backlog, invoiced_stores
FROM view_roster
JOIN kpi_cube c USING (month, rep_id)
JOIN total_dates USING (month)
WHERE scope = 'month' AND end_date = total_date
