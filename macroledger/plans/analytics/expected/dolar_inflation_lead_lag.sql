SELECT
    ipc.entity,
    date_diff('month', m.fecha, ipc.fecha)::INT AS lag_months,
    count(*) AS n_pairs,
    IF(count(DISTINCT valor) > 1 AND count(DISTINCT move) > 1, corr(valor, move), NULL) AS correlation
FROM {{monthly_values}} ipc
JOIN {{currency_moves}} m USING (entity)
WHERE indicador = 'ipc_variacion_mensual' AND lag_months BETWEEN 0 AND 6
GROUP BY ALL
HAVING n_pairs >= 12
