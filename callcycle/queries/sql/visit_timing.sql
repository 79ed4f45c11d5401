SELECT month, owner_rep_id AS rep_id, count(*) FILTER (visit_date < planned_date) AS early_visits,
       count(*) FILTER (visit_date = planned_date) AS on_day_visits,
       count(*) FILTER (visit_date > planned_date) AS late_visits,
       avg(visit_date - planned_date) AS mean_offset_days,
       greatest(max(visit_date - planned_date), 0)::INT AS max_late_days
FROM fact_visit
WHERE counted AND tracked
GROUP BY ALL
