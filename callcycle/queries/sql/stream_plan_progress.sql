SELECT planned_date, rep_id, count(*) AS planned,
       count(*) FILTER (store_status >= 2) AS visited_on_day,
       count(*) FILTER (store_status IN (1, 3)) AS with_order,
       count(*) FILTER (store_status = 3) AS visit_and_order,
       count(*) FILTER (store_status = 0) AS no_contact
FROM store_month
WHERE tracked
GROUP BY ALL
