SELECT entity, indicador, fecha, valor, descargado_en
FROM {{usable_observations}}
QUALIFY row_number() OVER (PARTITION BY entity, indicador, fecha ORDER BY descargado_en DESC, valor DESC) = 1
