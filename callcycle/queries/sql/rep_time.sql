SELECT month, rep_id, sum(paired_visits)::BIGINT AS paired_visits, sum(minutes_sum) AS minutes_sum
FROM rep_workday
JOIN report_months ON month = strftime(work_date, '%Y-%m')
WHERE work_date <= as_of
GROUP BY ALL
