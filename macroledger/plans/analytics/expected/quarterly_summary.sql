SELECT
    entity,
    year(fecha) AS anio,
    quarter(fecha) AS trimestre,
    (sum(valor::DECIMAL(18, 6)) FILTER (indicador = 'ipc_variacion_mensual'))::DOUBLE AS ipc_trimestral,
    count(*) FILTER (indicador = 'ipc_variacion_mensual') AS ipc_meses,
    avg(valor::DECIMAL(18, 6)) FILTER (indicador = 'imacec_mensual') AS imacec_promedio,
    count(*) FILTER (indicador = 'imacec_mensual') AS imacec_meses,
    arg_max(valor, fecha) FILTER (indicador = 'desempleo_trimestral') AS tasa_desempleo
FROM {{monthly_values}}
WHERE indicador IN ('ipc_variacion_mensual', 'imacec_mensual', 'desempleo_trimestral')
GROUP BY ALL
