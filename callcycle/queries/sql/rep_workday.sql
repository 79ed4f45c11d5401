SELECT visit_date AS work_date, login_rep_id AS rep_id, count(DISTINCT store_id) AS n_stores,
       min(first_checkin) AS first_checkin, max(last_checkout) AS last_checkout,
       count(v.minutes) AS paired_visits, coalesce(sum(v.minutes), 0) AS minutes_sum,
       avg(v.minutes) AS mean_minutes
FROM fact_visit v
JOIN store_visits USING (login, store_id, visit_date)
WHERE v.counted AND login_rep_id IS NOT NULL
GROUP BY ALL
