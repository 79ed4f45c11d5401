-- Every set of dates that a KPI query asks about, one row per date; family tells which query.
WITH ranges AS (
    SELECT 'to_date' AS family, month, '' AS scope, (month || '-01')::DATE AS start_date,
           as_of AS end_date
    FROM report_months
    UNION SELECT unnest(['periods', 'window']), month, scope, start_date, end_date
          FROM report_periods
    UNION SELECT 'monday', month, '',
                 greatest(date_trunc('week', end_date), date_trunc('month', end_date))::DATE, end_date
          FROM report_periods
    UNION SELECT 'daily', month, '', planned_date, planned_date FROM planned_stores
), days AS (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day FROM ranges
)
SELECT * FROM days
UNION ALL
SELECT 'weekday', month, isodow(day)::VARCHAR, start_date,
       max(day) OVER (PARTITION BY month, isodow(day)), day
FROM days
WHERE family = 'to_date'
