WITH valid AS (
    SELECT * FROM {{usable_observations}}
    SEMI JOIN (SELECT * FROM {{download_checks}} WHERE passed) USING (entity, indicador, descargado_en)
),
failed AS (
    SELECT indicador FROM valid WHERE indicador = 'dolar_observado' AND valor = 0
),
spread AS (
    SELECT entity, indicador, descargado_en, (date_trunc('quarter', fecha) + to_months(step))::DATE AS day
    FROM (SELECT *, unnest([0, 1, 2]) AS step FROM valid WHERE indicador = 'desempleo_trimestral')
),
results AS (
    SELECT entity, indicador, descargado_en, fecha FROM {{transform_all}}
    WHERE indicador NOT IN ('dolar_observado', 'desempleo_trimestral')
    UNION ALL
    SELECT entity, indicador, descargado_en, fecha FROM valid
    WHERE indicador = 'dolar_observado' AND indicador NOT IN (FROM failed)
    UNION ALL
    SELECT * FROM spread QUALIFY max(day) OVER (PARTITION BY entity, descargado_en) <= timezone('UTC', descargado_en)::DATE
),
downloads AS (
    SELECT entity, indicador, descargado_en, max(fecha) AS last_date FROM results GROUP BY ALL
),
loaded AS (
    SELECT entity, indicador, count(*) AS n, min(fecha) AS earliest, max(fecha) AS latest
    FROM results r
    WHERE NOT EXISTS (
        SELECT 1
        FROM downloads d
        WHERE d.entity = r.entity AND d.indicador = r.indicador
            AND d.descargado_en < r.descargado_en AND d.last_date >= r.fecha
    )
    GROUP BY ALL
)
SELECT
    entity,
    indicador,
    CASE
        WHEN indicador NOT IN ('dolar_observado', 'desempleo_trimestral')
            AND coalesce(profile, '') NOT IN ('monthly_rate', 'daily_unit', 'daily_price', 'monthly_index')
            THEN 'no_transform'
        WHEN indicador IN (FROM failed) THEN 'failed'
        WHEN n IS NULL THEN 'rejected'
        WHEN table_name IS NULL THEN 'no_table'
        ELSE 'ok'
    END AS status,
    IF(table_name IS NULL, 0, coalesce(n, 0)) AS stored_rows,
    IF(table_name IS NULL, NULL, earliest) AS first_date,
    IF(table_name IS NULL, NULL, latest) AS last_date
FROM (SELECT DISTINCT entity, indicador FROM observations)
LEFT JOIN series_catalog USING (indicador)
LEFT JOIN loaded USING (entity, indicador)
