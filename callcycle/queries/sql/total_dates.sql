-- The route day that each reported month's totals are taken on.
SELECT month, coalesce(max(end_date) FILTER (NOT future), min(end_date)) AS total_date
FROM report_periods
GROUP BY month
