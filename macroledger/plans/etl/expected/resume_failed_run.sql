WITH parts AS (
    SELECT entity, indicador, 1 AS old_rows, 0 AS new_rows, fecha FROM stored_values
    UNION ALL
    SELECT entity, indicador, 0, new_rows, last_date FROM {{full_run}} WHERE new_rows > 0
)
SELECT
    table_name,
    entity,
    sum(old_rows)::BIGINT AS rows_before,
    sum(old_rows + IF(table_name IN ('ipc_mensual', 'uf_diario'), new_rows, 0))::BIGINT AS rows_after_stop,
    sum(old_rows + new_rows)::BIGINT AS rows_after_restart,
    max(fecha) AS last_date
FROM parts
JOIN series_catalog USING (indicador)
WHERE table_name IS NOT NULL
GROUP BY ALL
