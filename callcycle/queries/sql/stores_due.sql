-- Tracked stores that are due in a reported month, and whether they were visited.
SELECT p.*, EXISTS (SELECT 1 FROM store_visits v
                    WHERE v.month = p.month AND v.store_id = p.store_id AND counted
                      AND visit_date <= as_of) AS visited
FROM fact_plan p
JOIN report_months USING (month)
WHERE tracked AND planned_date <= as_of
