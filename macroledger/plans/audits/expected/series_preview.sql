SELECT
    entity,
    indicador,
    (row_number() OVER (PARTITION BY entity, indicador ORDER BY fecha) - 1)::INT AS pos,
    fecha,
    valor,
    count(*) OVER (PARTITION BY entity, indicador) AS total_rows
FROM {{current_values}}
QUALIFY pos < 3
