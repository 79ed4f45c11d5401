SELECT *, CASE WHEN planned_date > (SELECT as_of FROM report_months m WHERE m.month = s.month)
               THEN 'upcoming' WHEN served_on IS NULL THEN 'open' ELSE 'served' END AS situation
FROM (
    SELECT p.*, if(
        tracked,
        (SELECT min(visit_date) FROM store_visits v
         WHERE v.month = p.month AND v.store_id = p.store_id AND counted AND visit_date <= as_of),
        (SELECT min(issue_date) FROM fact_order o
         WHERE o.month = p.month AND o.store_id = p.store_id AND valid AND issue_date <= as_of)
    ) AS served_on
    FROM planned_stores p
    JOIN report_months USING (month)
) s
