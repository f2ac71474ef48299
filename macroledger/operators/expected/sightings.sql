SELECT entity, indicador, fecha, descargado_en, max(valor) AS valor FROM {{usable_observations}} GROUP BY ALL
