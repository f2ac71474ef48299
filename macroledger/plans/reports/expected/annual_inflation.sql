SELECT
    entity,
    year(fecha) AS anio,
    round(sum(valor::DECIMAL(18, 6)), 2)::DOUBLE AS inflacion_anual_pct,
    count(*) AS meses_con_dato
FROM {{usable_stored_values}}
WHERE indicador = 'ipc_variacion_mensual'
GROUP BY ALL
