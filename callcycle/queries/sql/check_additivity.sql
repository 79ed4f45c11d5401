WITH levels AS (
    SELECT month, org_level AS cut, org_code,
           unnest(['planned', 'visited_on_day', 'with_order', 'visit_and_order', 'no_contact',
                   'off_day', 'phone_planned', 'phone_with_order', 'order_value',
                   'visited_to_date']) AS measure,
           unnest([planned, visited_on_day, with_order, visit_and_order, no_contact, off_day,
                   phone_planned, phone_with_order, order_value, visited_to_date]) AS value
    FROM report_months LEFT JOIN org_rollup USING (month)
), parts AS (
    SELECT month, cut, measure, value FROM levels WHERE org_code <> 'NONE'
    UNION ALL
    SELECT month, 'daily', unnest(['planned', 'visited_on_day']), unnest([planned, visited_on_day])
    FROM rep_daily JOIN report_months USING (month) WHERE route_date <= as_of
    UNION ALL SELECT month, 'adherence', 'visited_to_date', visited_stores FROM month_adherence
), cases AS (
    SELECT month, unnest(['N1', 'N2', 'N3', 'N4', 'daily', 'adherence']) AS cut, measure,
           coalesce(sum(value) FILTER (org_code = 'ALL'), 0)::DECIMAL(28,4) AS total_value
    FROM levels
    GROUP BY month, measure
)
SELECT month, cut, measure, coalesce(sum(value), 0)::DECIMAL(28,4) AS parts_value, total_value,
       CASE WHEN EXISTS (SELECT 1 FROM fact_plan p WHERE p.month = c.month AND CASE c.cut
                         WHEN 'N1' THEN n1_id WHEN 'N2' THEN n2_id WHEN 'N3' THEN n3_id
                         ELSE rep_id END IS NULL) THEN 'skipped'
            WHEN abs(parts_value - total_value) > 0.01 THEN 'mismatch' ELSE 'ok' END AS verdict
FROM cases c
LEFT JOIN parts USING (month, cut, measure)
WHERE (cut = 'adherence') = (measure = 'visited_to_date')
  AND (cut <> 'daily' OR measure IN ('planned', 'visited_on_day'))
GROUP BY month, cut, measure, total_value
