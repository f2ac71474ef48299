SELECT
    entity,
    date_trunc('month', fecha)::DATE AS fecha,
    avg(valor) AS dolar_promedio,
    min(valor) AS dolar_min,
    max(valor) AS dolar_max
FROM {{usable_stored_values}}
WHERE indicador = 'dolar_observado'
GROUP BY ALL
