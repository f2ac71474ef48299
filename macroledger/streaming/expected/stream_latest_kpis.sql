SELECT
    entity,
    indicador,
    fecha,
    valor,
    lag(fecha) OVER w AS previous_date,
    lag(valor) OVER w AS previous_valor,
    (valor / nullif(lag(valor) OVER w, 0) - 1) * 100 AS change_pct
FROM {{current_values}}
WINDOW w AS (PARTITION BY entity, indicador ORDER BY fecha)
QUALIFY lead(fecha) OVER w IS NULL
