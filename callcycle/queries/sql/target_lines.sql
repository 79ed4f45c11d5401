-- Live targets, typed, each with the row that is kept for its key.
SELECT *, min(row_id) FILTER (fault IS NULL)
              OVER (PARTITION BY month, store_id, category, metric) AS kept_row_id
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(period, '\d+(\.0)?')
                     AND try_cast(period AS DOUBLE) BETWEEN 1 AND 80000
                THEN strftime(DATE '1899-12-30' + period::DOUBLE::INT, '%Y-%m')
                WHEN regexp_matches(period, '^\d{4}[-/](0[1-9]|1[0-2])')
                THEN period[1:4] || '-' || period[6:7] END AS month,
           CASE target_type WHEN 'VALOR (R$)' THEN 'revenue'
                            WHEN 'VOLUME (KG)' THEN 'weight' END AS metric,
           CASE WHEN store_id IS NULL OR category IS NULL OR month IS NULL OR target_type IS NULL
                     OR amount IS NULL THEN 'missing_required'
                WHEN metric IS NULL THEN 'unknown_value' END AS fault
    FROM (
        SELECT row_id, source_file, as_code(store_code) AS store_id, as_text(category) AS category,
               trimmed(period_text) AS period, as_text(target_type) AS target_type, amount
        FROM store_targets
        WHERE is_live(source_file)
    )
)
