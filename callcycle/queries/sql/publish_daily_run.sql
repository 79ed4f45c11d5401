SELECT section, coalesce(subject, 'ALL') AS subject, coalesce(month, 'ALL') AS month, metric,
       metric_value::DECIMAL(28,4) AS metric_value, as_of, newest_file
FROM (
    SELECT 'overlap' AS section, feed AS subject, metric, metric_value
    FROM (SELECT * EXCLUDE (months_without_plan) FROM key_overlap)
    UNPIVOT (metric_value FOR metric IN (COLUMNS(* EXCLUDE (feed))))
    UNION ALL BY NAME
    SELECT 'billing' AS section, *
    FROM (SELECT month, COLUMNS(* EXCLUDE (month))::DECIMAL(28,4) FROM reconcile_sellin)
    UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE (month))))
    UNION ALL BY NAME
    SELECT 'rejected' AS section, source_table AS subject, reason AS metric, count(*) AS metric_value
    FROM rejected_rows
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'org' AS section, finding AS metric, count(*) AS metric_value
    FROM check_org
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'published' AS section, view_level || '/' || view_code AS subject, month,
           'documents' AS metric, n_documents AS metric_value, as_of, newest_file
    FROM view_document_counts
    JOIN report_months USING (month)
    LEFT JOIN month_freshness USING (month)
)
