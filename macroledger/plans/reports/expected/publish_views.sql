-- A view's row exists before the second load if its earliest stored date does.
WITH view_rows AS (
    SELECT 'vw_resumen_mensual' AS view_name, entity, fecha AS since FROM {{monthly_summary}}
    UNION ALL
    SELECT 'vw_ultimos_13_meses', entity, fecha FROM {{last_13_months}}
    UNION ALL
    SELECT 'vw_uf_anual', entity, min(fecha)
    FROM {{usable_stored_values}}
    WHERE indicador = 'uf_diario'
    GROUP BY entity, last_day(fecha)
    UNION ALL
    SELECT 'vw_ipc_acumulado_anual', entity, min(fecha)
    FROM {{usable_stored_values}}
    WHERE indicador = 'ipc_variacion_mensual'
    GROUP BY entity, year(fecha)
)
SELECT
    view_name,
    entity,
    count(*) FILTER (since < DATE '2024-07-01') AS rows_before,
    count(*) AS rows_after,
    year(min(since)) AS first_year,
    year(max(since)) AS last_year
FROM view_rows
GROUP BY ALL
