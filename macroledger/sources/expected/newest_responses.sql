SELECT r.* EXCLUDE (obs), c.indicador, c.profile, c.table_name
FROM {{classified_responses}} r
JOIN series_catalog c USING (serie_id)
QUALIFY row_number() OVER (PARTITION BY entity, indicador ORDER BY descargado_en DESC, request_id DESC) = 1
