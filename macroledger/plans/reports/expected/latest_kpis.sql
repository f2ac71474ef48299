SELECT * FROM {{one_per_date}} QUALIFY fecha = max(fecha) OVER (PARTITION BY entity, indicador)
