-- The 18 KPIs per date set at every level of the organisation.
SELECT *, planned - visited_on_day AS missed, visited_on_day + off_day AS total_visited,
       100 * visited_on_day / nullif(planned, 0) AS pct_on_day,
       100 * visited_to_date / nullif(planned, 0) AS pct_adherence,
       100 * with_order / nullif(planned, 0) AS pct_ordering
FROM (
    SELECT family, month, scope, start_date, end_date, org_level, org_code,
           sum(planned)::BIGINT AS planned, sum(visited_on_day)::BIGINT AS visited_on_day,
           sum(visited_to_date)::BIGINT AS visited_to_date, sum(with_order)::BIGINT AS with_order,
           sum(visit_and_order)::BIGINT AS visit_and_order, sum(no_contact)::BIGINT AS no_contact,
           sum(order_value)::DECIMAL(28,4) AS order_value, sum(order_qty)::DECIMAL(28,4) AS order_qty,
           sum(phone_planned)::BIGINT AS phone_planned,
           sum(phone_with_order)::BIGINT AS phone_with_order,
           sum(phone_value)::DECIMAL(28,4) AS phone_value, sum(phone_qty)::DECIMAL(28,4) AS phone_qty,
           sum(off_day)::BIGINT AS off_day
    FROM (
        SELECT *, unnest(['N4', 'N3', 'N2', 'N1', 'ALL']) AS org_level,
               unnest([rep_id, n3, n2, n1, 'ALL']) AS org_code
        FROM rep_kpis
    )
    GROUP BY ALL
)
