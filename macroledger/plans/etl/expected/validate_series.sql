SELECT * FROM {{download_checks}}
UNION ALL
SELECT entity, indicador, NULL, 0, 0, 0, NULL, NULL, false
FROM (
    SELECT entity, indicador
    FROM (SELECT DISTINCT entity FROM observations), series_catalog
    WHERE profile IS NOT NULL AND table_name IS NOT NULL
    EXCEPT
    SELECT entity, indicador FROM observations
)
