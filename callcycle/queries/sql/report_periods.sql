WITH days AS (
    SELECT month, cal_date AS end_date, week_start, (month || '-01')::DATE AS day_one,
           week_name[2]::INT AS band, cal_date > as_of AS future
    FROM dim_calendar JOIN report_months USING (month)
    WHERE route_day
)
SELECT month, scope, start_date, end_date,
       coalesce(list_sum([30, 30, 20, 20][first_band:band]), 0)::INT AS target_pct, future
FROM (
    SELECT *, NULL::INT AS first_band, 'day' AS scope, end_date AS start_date FROM days
    UNION ALL SELECT *, band, 'week', week_start FROM days
    UNION ALL SELECT *, 1, 'month', day_one FROM days
    UNION ALL SELECT *, 'span', day_one + 7 * (earlier - 1)
              FROM (SELECT *, unnest(range(1, band))::INT AS earlier FROM days)
)
