SELECT
    entity,
    fecha,
    valor AS variacion_mensual,
    (product(1 + valor / 100) OVER (PARTITION BY entity, year(fecha) ORDER BY fecha) - 1) * 100 AS year_to_date_pct,
    CASE WHEN min(fecha) OVER w = fecha - INTERVAL 11 MONTH AND count(*) OVER w = 12
        THEN (product(1 + valor / 100) OVER w - 1) * 100
    END AS twelve_month_pct
FROM {{monthly_values}}
WHERE indicador = 'ipc_variacion_mensual'
WINDOW w AS (PARTITION BY entity ORDER BY fecha ROWS 11 PRECEDING)
