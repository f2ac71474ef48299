SELECT entity, indicador, fecha, valor, base_value, valor / nullif(base_value, 0) * 100 AS rebased
FROM {{monthly_values}}
LEFT JOIN (
    SELECT entity, indicador, avg(valor) AS base_value
    FROM {{monthly_values}}
    WHERE year(fecha) = 2018
    GROUP BY ALL
    HAVING count(*) = 12
) USING (entity, indicador)
WHERE indicador IN ('imacec_mensual', 'ipc_indice')
