-- The additive KPIs per date set and rep.
WITH cohort AS (
    SELECT family, s.month, scope, start_date, end_date, s.store_id, rep_id, s.tracked,
           visited_on_day AS on_day,
           if(family = 'window', visited_on_day, coalesce(first_visit <= end_date, false)) AS visited,
           if(min(family) = 'window', min(window_orders), count(order_id)) > 0 AS ordered,
           if(min(family) = 'window', min(window_value), sum(order_total)) AS value,
           if(min(family) = 'window', min(window_qty), sum(quantity)) AS qty
    FROM kpi_date_sets
    JOIN store_month s ON s.planned_date = day
    LEFT JOIN (SELECT * FROM fact_order WHERE valid) o
           ON o.month = s.month AND o.store_id = s.store_id AND issue_date <= end_date
    GROUP BY ALL
), strays AS (
    SELECT DISTINCT family, v.month, scope, start_date, end_date, store_id, owner_rep_id AS rep_id,
           true AS stray
    FROM kpi_date_sets
    JOIN fact_visit v ON visit_date = day
    WHERE counted AND tracked AND NOT on_planned_day
)
SELECT family, month, scope, start_date, end_date, rep_id, coalesce(n1_id, 'NONE') AS n1,
       coalesce(n2_id, 'NONE') AS n2, coalesce(n3_id, 'NONE') AS n3,
       count(*) FILTER (tracked) AS planned, count(*) FILTER (tracked AND on_day) AS visited_on_day,
       count(*) FILTER (tracked AND visited) AS visited_to_date,
       count(*) FILTER (tracked AND ordered) AS with_order,
       count(*) FILTER (tracked AND visited AND ordered) AS visit_and_order,
       count(*) FILTER (tracked AND NOT visited AND NOT ordered) AS no_contact,
       coalesce(sum(value) FILTER (tracked), 0) AS order_value,
       coalesce(sum(qty) FILTER (tracked), 0) AS order_qty,
       count(*) FILTER (NOT tracked) AS phone_planned,
       count(*) FILTER (NOT tracked AND ordered) AS phone_with_order,
       coalesce(sum(value) FILTER (NOT tracked), 0) AS phone_value,
       coalesce(sum(qty) FILTER (NOT tracked), 0) AS phone_qty, count(stray) AS off_day
FROM (SELECT * FROM cohort UNION ALL BY NAME SELECT * FROM strays)
LEFT JOIN resolve_org_chain USING (rep_id)
GROUP BY ALL
