SELECT entity, fecha, valor AS valor_dolar, count(*) OVER w AS n_obs, avg(valor) OVER w AS promedio_30d
FROM {{current_values}}
WHERE indicador = 'dolar_observado'
WINDOW w AS (PARTITION BY entity ORDER BY fecha RANGE INTERVAL 29 DAY PRECEDING)
