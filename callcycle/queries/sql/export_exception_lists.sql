-- Every list's header, and each listed row's fields as text.
WITH headers AS (
    SELECT unnest(['unpaired', 'short', 'long', 'off_plan', 'non_business_day', 'other_rep'])
               AS list_name,
           'login;store_id;visit_date;reason;store_name;minutes;login_rep_id;owner_rep_id' AS names
    UNION ALL VALUES
    ('reps_without_checkins', 'rep_id;login;closed_on;active;n1_label;n2_label;n3_label;n4_label;'
                              || 'uses_app;n_stores;n_tracked_store_months'),
    ('unmapped_logins', 'login;user_name;n_visits;plan_visits;likely_rep_id;likely_rep_visits'),
    ('orders_outside_window', 'order_id;store_id;store_name;owner_rep_id;issue_date;planned_date;'
                              || 'days_from_plan;order_status;order_total'),
    ('owner_mismatches', 'store_id;plan_rep_id;in_base;base_rep_id;base_rep_name;base_n3_id;'
                         || 'base_n1_id;n_months'),
    ('sellin_coverage', 'month;finding;subject;plan_rep_id;summary_rep_id;revenue'),
    ('sellin_diffs', 'month;store_id;measure;in_summary;summary_value;detail_value')
), listed AS (
    SELECT reason AS list_name,
           [csv_text(login), store_id, visit_date::VARCHAR, reason, csv_text(store_name),
            csv_number(minutes), login_rep_id, owner_rep_id] AS fields
    FROM visit_exceptions
    UNION ALL
    SELECT 'reps_without_checkins',
           [rep_id, csv_text(login), closed_on::VARCHAR, csv_flag(active), csv_text(n1_label),
            csv_text(n2_label), csv_text(n3_label), csv_text(n4_label), csv_flag(uses_app),
            n_stores::VARCHAR, n_tracked_store_months::VARCHAR]
    FROM dim_rep WHERE NOT uses_app
    UNION ALL
    SELECT 'unmapped_logins',
           [csv_text(login), csv_text(user_name), n_visits::VARCHAR, plan_visits::VARCHAR,
            likely_rep_id, likely_rep_visits::VARCHAR]
    FROM unmapped_logins
    UNION ALL
    SELECT 'orders_outside_window',
           [csv_text(order_id), store_id, csv_text(store_name), owner_rep_id, issue_date::VARCHAR,
            planned_date::VARCHAR, days_from_plan::VARCHAR, csv_text(order_status),
            csv_number(order_total)]
    FROM orders_outside_window
    UNION ALL
    SELECT 'owner_mismatches',
           [store_id, plan_rep_id, csv_flag(in_base), base_rep_id, csv_text(base_rep_name),
            base_n3_id, base_n1_id, n_months::VARCHAR]
    FROM owner_mismatches
    UNION ALL
    SELECT 'sellin_coverage',
           [month, finding, subject, plan_rep_id, summary_rep_id, csv_number(revenue)]
    FROM sellin_coverage
    UNION ALL
    SELECT 'sellin_diffs',
           [month, store_id, measure, csv_flag(in_summary), csv_number(summary_value),
            csv_number(detail_value)]
    FROM sellin_diffs
)
SELECT list_name, chr(65279) || names AS csv_line, true AS is_header FROM headers
UNION ALL
SELECT list_name, array_to_string([coalesce(field, '') FOR field IN fields], ';'), false FROM listed
