SELECT month, count(summary_rep_id) AS summary_stores, count(plan_rep_id) AS planned_stores,
       count(summary_rep_id || plan_rep_id) AS matched_stores,
       coalesce(sum(revenue) FILTER (plan_rep_id IS NULL), 0)::DECIMAL(28,4) AS off_plan_revenue,
       (SELECT count(*) FROM sellin_coverage c WHERE c.month = s.month AND finding = 'other_rep')
           AS other_rep_stores,
       (SELECT count(*) FROM sellin_coverage c WHERE c.month = s.month AND finding = 'unknown_rep')
           AS unknown_reps,
       (SELECT count(*) FROM sellin_diffs d WHERE d.month = s.month AND measure = 'backlog')
           AS backlog_diffs,
       (SELECT count(*) FROM sellin_diffs d WHERE d.month = s.month AND measure = 'revenue')
           AS revenue_diffs,
       (SELECT count(*) FROM sellin_diffs d WHERE d.month = s.month AND measure = 'budget')
           AS budget_diffs,
       coalesce(sum(s.budget) FILTER (plan_rep_id IS NOT NULL), 0)::DECIMAL(28,4) AS summary_budget,
       CASE WHEN month IN (SELECT month FROM target_rollup)
            THEN coalesce(sum(t.budget) FILTER (plan_rep_id IS NOT NULL), 0)
       END::DECIMAL(28,4) AS target_budget
FROM reconciled_stores s
LEFT JOIN target_rollup t USING (month, store_id)
GROUP BY month
