SELECT as_of, entity, indicador, fecha, valor, descargado_en
FROM {{usable_observations}}
JOIN (SELECT make_date(2024, unnest(range(1, 13)), 5) AS as_of)
    ON fecha <= as_of AND timezone('UTC', descargado_en)::DATE <= as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, entity, indicador ORDER BY fecha DESC, descargado_en DESC, valor DESC
) = 1
