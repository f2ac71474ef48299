SELECT
    entity,
    indicador,
    year(fecha) AS anio,
    month(fecha) AS mes,
    count(*) AS n_days,
    avg(valor) AS promedio,
    min(valor) AS minimo,
    max(valor) AS maximo
FROM {{current_values}}
WHERE indicador IN ('uf_diario', 'dolar_observado')
GROUP BY ALL
