SELECT entity, indicador, fecha, max(valor) AS valor FROM {{usable_stored_values}} GROUP BY ALL
