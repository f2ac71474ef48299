WITH accepted AS (
    SELECT *, row_number() OVER (PARTITION BY blob_name ORDER BY fecha, valor) AS n
    FROM {{archive_records}}
    JOIN series_catalog USING (indicador)
    WHERE isfinite(valor) AND profile IN ('monthly_rate', 'daily_unit', 'daily_price', 'monthly_index')
        AND blob_name NOT IN (
            SELECT blob_name FROM {{archive_records}} WHERE fecha IS NULL OR fecha > DATE '2024-12-31'
        )
)
SELECT
    blob_name,
    table_name,
    entity,
    indicador,
    run_stamp,
    fecha,
    valor,
    {{>profile_measures}}
FROM accepted
WINDOW w AS (PARTITION BY blob_name ORDER BY n)
