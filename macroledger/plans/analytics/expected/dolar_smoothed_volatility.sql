WITH changes AS (
    SELECT entity, fecha, (valor / lag(valor) OVER (PARTITION BY entity ORDER BY fecha) - 1) * 100 AS change_pct
    FROM {{current_values}}
    WHERE indicador = 'dolar_observado' AND valor > 0
    QUALIFY change_pct IS NOT NULL
)
SELECT
    *,
    sqrt(list_reduce(
        list(change_pct * change_pct) OVER (PARTITION BY entity ORDER BY fecha),
        lambda smoothed, squared: 0.94 * smoothed + 0.06 * squared
    )) AS volatility_pct
FROM changes
