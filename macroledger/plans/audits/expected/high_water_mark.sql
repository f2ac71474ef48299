SELECT
    entity,
    indicador,
    max(fecha) AS mark,
    count(s.entity) AS stored_rows,
    DATE '2024-12-31' - max(fecha) AS days_behind
FROM (SELECT * FROM (SELECT DISTINCT entity FROM stored_values), series_catalog WHERE table_name IS NOT NULL)
LEFT JOIN stored_values s USING (entity, indicador)
GROUP BY entity, indicador
