WITH valid AS (
    SELECT * FROM {{replayed_archives}}
    WHERE blob_name IN (
        SELECT blob_name FROM {{archive_records}} GROUP BY blob_name, run_stamp
        HAVING max(fecha) <= try_strptime(run_stamp[:8], '%Y%m%d')
    )
),
files AS (
    SELECT entity, indicador, run_stamp, blob_name, max(fecha) AS last_date FROM valid GROUP BY ALL
)
SELECT * EXCLUDE (blob_name, indicador, run_stamp)
FROM valid r
WHERE table_name IS NOT NULL AND NOT EXISTS (
    SELECT 1
    FROM files f
    WHERE f.entity = r.entity AND f.indicador = r.indicador
        AND (f.run_stamp, f.blob_name) < (r.run_stamp, r.blob_name) AND f.last_date >= r.fecha
)
