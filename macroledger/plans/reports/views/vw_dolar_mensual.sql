-- The exchange rate month by month, dated on the month's first day. Repeated rows all count.
SELECT
    entity,
    trunc(fecha, 'month') AS fecha,
    avg(valor) AS dolar_promedio,
    min(valor) AS dolar_min,
    max(valor) AS dolar_max
FROM {vw_valores}
WHERE indicador = 'dolar_observado'
GROUP BY ALL
