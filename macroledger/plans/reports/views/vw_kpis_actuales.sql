-- The latest value of every series.
SELECT entity, indicador, max(fecha) AS fecha, max(struct(fecha, valor)).valor AS valor
FROM {vw_valores}
GROUP BY ALL
