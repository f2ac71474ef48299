-- The unit of account on the last observed day of each month.
SELECT
    entity,
    bigint(year(fecha)) AS anio,
    bigint(month(fecha)) AS mes,
    max(fecha) AS fecha,
    max(struct(fecha, valor)).valor AS valor_uf
FROM {vw_valores}
WHERE indicador = 'uf_diario'
GROUP BY ALL
