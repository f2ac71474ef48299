SELECT
    now.entity,
    now.fecha,
    now.valor AS indice_imacec,
    earlier.valor AS indice_anterior,
    round_even((now.valor / nullif(earlier.valor, 0) - 1) * 100 * 100, 0) / 100 AS variacion_anual_pct
FROM {{monthly_values}} now
LEFT JOIN {{monthly_values}} earlier
    ON earlier.entity = now.entity AND earlier.indicador = now.indicador AND earlier.fecha = now.fecha - INTERVAL 1 YEAR
WHERE now.indicador = 'imacec_mensual'
