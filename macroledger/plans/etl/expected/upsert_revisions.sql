SELECT
    entity,
    indicador,
    fecha,
    coalesce(c.valor, s.valor) AS valor,
    s.valor AS previous_valor,
    CASE WHEN s.valor IS NULL THEN 'inserted' WHEN c.valor <> s.valor THEN 'updated' ELSE 'kept' END AS action
FROM {{one_per_date}} s
FULL JOIN (
    SELECT * FROM {{current_values}} JOIN series_catalog USING (indicador) WHERE table_name IS NOT NULL
) c USING (entity, indicador, fecha)
