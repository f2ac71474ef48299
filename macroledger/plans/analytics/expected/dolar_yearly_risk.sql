WITH days AS (
    SELECT
        entity,
        year(fecha) AS anio,
        (valor / lag(valor) OVER (PARTITION BY entity ORDER BY fecha) - 1) * 100 AS change,
        (1 - valor / max(valor) OVER (PARTITION BY entity, year(fecha) ORDER BY fecha)) * 100 AS drawdown
    FROM {{current_values}}
    WHERE indicador = 'dolar_observado' AND valor > 0
)
SELECT
    entity,
    anio,
    count(change) AS n_changes,
    stddev_samp(change) AS volatility_pct,
    max(drawdown) AS max_drawdown_pct
FROM days
GROUP BY ALL
