SELECT e.*, indicador
FROM {{extract_series}} e
JOIN series_catalog USING (serie_id)
WHERE fecha BETWEEN DATE '2015-01-01' AND DATE '2024-12-31'
