WITH newest AS (
    SELECT entity, indicador, fecha, valor
    FROM (
        SELECT entity, indicador, fecha, valor, descargado_en
        FROM {{usable_observations}}
        JOIN {{download_checks}} USING (entity, indicador, descargado_en)
        WHERE passed
        UNION ALL
        SELECT entity, indicador, fecha, valor, NULL FROM {{usable_stored_values}}
    )
    QUALIFY row_number() OVER (
        PARTITION BY entity, indicador, fecha ORDER BY descargado_en DESC NULLS LAST, valor DESC
    ) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity, indicador ORDER BY fecha) AS n
    FROM newest
    JOIN series_catalog USING (indicador)
    WHERE table_name IS NOT NULL AND profile IN ('monthly_rate', 'daily_unit', 'daily_price', 'monthly_index')
)
SELECT
    table_name,
    entity,
    fecha,
    valor,
    {{>profile_measures}}
FROM numbered
WINDOW w AS (PARTITION BY entity, indicador ORDER BY n)
UNION ALL BY NAME
SELECT table_name, entity, fecha, valor
FROM stored_values
JOIN series_catalog USING (indicador)
WHERE table_name IS NOT NULL
    AND coalesce(profile, '') NOT IN ('monthly_rate', 'daily_unit', 'daily_price', 'monthly_index')
