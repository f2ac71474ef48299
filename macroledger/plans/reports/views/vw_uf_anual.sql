-- The unit of account month by month. Repeated rows all count.
SELECT
    entity,
    bigint(year(fecha)) AS anio,
    bigint(month(fecha)) AS mes,
    avg(valor) AS uf_promedio_mes,
    min(valor) AS uf_min_mes,
    max(valor) AS uf_max_mes,
    max(valor) - min(valor) AS uf_rango_mes
FROM {vw_valores}
WHERE indicador = 'uf_diario'
GROUP BY ALL
ORDER BY entity, anio, mes
