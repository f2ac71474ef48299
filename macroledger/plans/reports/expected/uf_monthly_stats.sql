SELECT
    entity,
    year(fecha) AS anio,
    month(fecha) AS mes,
    avg(valor) AS uf_promedio_mes,
    min(valor) AS uf_min_mes,
    max(valor) AS uf_max_mes,
    max(valor) - min(valor) AS uf_rango_mes
FROM {{usable_stored_values}}
WHERE indicador = 'uf_diario'
GROUP BY ALL
