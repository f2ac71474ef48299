WITH records AS (
    SELECT * FROM {{archive_records}} WHERE isfinite(valor)
),
held AS (
    SELECT
        entity,
        indicador,
        fecha,
        valor,
        count(DISTINCT blob_name) AS files,
        first(blob_name ORDER BY run_stamp, blob_name) AS first_blob
    FROM records
    GROUP BY ALL
)
SELECT
    s.entity,
    s.indicador,
    s.fecha,
    s.valor,
    CASE WHEN files > 0 THEN 'archived' WHEN dated THEN 'other_value' ELSE 'not_archived' END AS status,
    coalesce(files, 0) AS n_snapshots,
    first_blob
FROM {{usable_stored_values}} s
LEFT JOIN held USING (entity, indicador, fecha, valor)
LEFT JOIN (SELECT DISTINCT entity, indicador, fecha, true AS dated FROM records) USING (entity, indicador, fecha)
