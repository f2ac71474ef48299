-- A row is loaded unless an earlier download of its series reached its date.
WITH downloads AS (
    SELECT entity, indicador, descargado_en, max(fecha) AS last_date FROM {{transform_all}} GROUP BY ALL
)
SELECT table_name, profile, t.*
FROM {{transform_all}} t
JOIN series_catalog USING (indicador)
WHERE table_name IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM downloads d
    WHERE d.entity = t.entity AND d.indicador = t.indicador
        AND d.descargado_en < t.descargado_en AND d.last_date >= t.fecha
)
