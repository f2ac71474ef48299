SELECT now.entity, now.fecha, (now.valor / earlier.valor - 1) * 100 AS move
FROM {{monthly_values}} now
JOIN {{monthly_values}} earlier
    ON earlier.entity = now.entity AND earlier.indicador = now.indicador
        AND earlier.fecha = now.fecha - INTERVAL 1 MONTH
WHERE now.indicador = 'dolar_observado' AND now.valor > 0 AND earlier.valor > 0
