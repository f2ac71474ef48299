SELECT * FROM stored_values
UNION ALL
SELECT entity, indicador, fecha, valor
FROM {{current_values}}
JOIN series_catalog USING (indicador)
LEFT JOIN (SELECT entity, indicador, max(fecha) AS mark FROM stored_values GROUP BY ALL) USING (entity, indicador)
WHERE table_name IS NOT NULL AND (mark IS NULL OR fecha > mark)
