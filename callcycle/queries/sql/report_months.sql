WITH reach AS (
    SELECT (SELECT max(event_date) FROM ingest_checkins) AS last_event,
           (SELECT max(issue_date) FROM ingest_orders) AS last_order
), months AS (
    SELECT DISTINCT month,
           (SELECT least(last_event, last_order) FROM reach
            WHERE last_event IS NOT NULL AND last_order IS NOT NULL) AS cutoff
    FROM ingest_route_plan
)
SELECT month, month < strftime(cutoff, '%Y-%m') AS closed,
       if(closed, last_day((month || '-01')::DATE), cutoff) AS as_of, cutoff
FROM months
WHERE month <= strftime(cutoff, '%Y-%m')
QUALIFY max(month) OVER () = strftime(cutoff, '%Y-%m')
    AND row_number() OVER (ORDER BY month DESC) <= 13
