SELECT entity, indicador, date_trunc('month', o.fecha)::DATE AS fecha, valor
FROM {{usable_observations}} o
QUALIFY row_number() OVER (
    PARTITION BY entity, indicador, date_trunc('month', o.fecha)
    ORDER BY o.fecha DESC, descargado_en DESC, valor DESC
) = 1
