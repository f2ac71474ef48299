SELECT entity, indicador, fecha, max(valor) AS valor, count(*) AS n_copies, count(DISTINCT valor) > 1 AS conflicting
FROM {{usable_stored_values}}
GROUP BY ALL
