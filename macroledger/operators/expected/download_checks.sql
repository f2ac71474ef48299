SELECT
    entity,
    indicador,
    descargado_en,
    count(*) AS n_rows,
    count(*) - count(fecha) AS null_dates,
    count(*) FILTER (fecha > timezone('UTC', descargado_en)::DATE) AS future_dates,
    min(fecha) AS first_date,
    max(fecha) AS last_date,
    null_dates = 0 AND future_dates = 0 AS passed
FROM observations
GROUP BY entity, indicador, descargado_en
