WITH pairs AS (
    SELECT
        blob_name,
        entity,
        indicador,
        run_stamp,
        lag(run_stamp) OVER w AS previous_stamp,
        lag(blob_name) OVER w AS previous_blob
    FROM {{archives}}
    WINDOW w AS (PARTITION BY entity, indicador ORDER BY run_stamp, blob_name)
    QUALIFY previous_blob IS NOT NULL
),
points AS (
    SELECT blob_name, fecha, max(valor) AS valor
    FROM {{archive_records}}
    WHERE fecha IS NOT NULL AND isfinite(valor)
    GROUP BY ALL
),
earlier AS (
    SELECT pairs.blob_name, fecha, valor AS previous FROM pairs JOIN points ON points.blob_name = previous_blob
)
SELECT
    blob_name,
    entity,
    indicador,
    run_stamp,
    previous_stamp,
    count(valor) FILTER (previous IS NULL) AS n_added,
    count(previous) FILTER (valor IS NULL) AS n_dropped,
    count(*) FILTER (valor <> previous) AS n_changed,
    count(*) FILTER (valor = previous) AS n_same
FROM pairs
LEFT JOIN (SELECT * FROM points FULL JOIN earlier USING (blob_name, fecha)) USING (blob_name)
GROUP BY ALL
