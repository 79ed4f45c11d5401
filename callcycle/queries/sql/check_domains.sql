SELECT source_table, found_value, count(*) AS n_rows, severity
FROM (
    SELECT 'checkin_log' AS source_table, kind AS found_value, 'fatal' AS severity
    FROM checkin_lines WHERE kind NOT IN ('CHECKIN', 'CHECKOUT')
    UNION ALL SELECT 'store_targets', target_type, 'fatal'
    FROM target_lines WHERE target_type NOT IN ('VALOR (R$)', 'VOLUME (KG)')
    UNION ALL SELECT 'route_plan', channel, 'warning'
    FROM plan_lines WHERE channel NOT IN ('PRESENCIAL', 'TELEFONE')
    UNION ALL SELECT 'order_log', order_status, 'warning'
    FROM order_lines
    WHERE order_id IS NOT NULL AND order_status NOT IN
        ('Aberto', 'Fatur. Parcial', 'Faturado', 'Fatur. + Canc.', 'Bloqueado', 'Cancelado')
)
GROUP BY ALL
