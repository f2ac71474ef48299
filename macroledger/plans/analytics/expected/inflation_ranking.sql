WITH sums AS (
    SELECT fecha, entity, (sum(valor::DECIMAL(18, 6)) OVER w)::DOUBLE AS inflacion_12m
    FROM {{monthly_values}}
    WHERE indicador = 'ipc_variacion_mensual'
    WINDOW w AS (PARTITION BY entity ORDER BY fecha RANGE INTERVAL 11 MONTH PRECEDING)
    QUALIFY count(*) OVER w = 12
)
SELECT
    *,
    rank() OVER (PARTITION BY fecha ORDER BY inflacion_12m DESC) AS ranking,
    count(*) OVER (PARTITION BY fecha) AS n_entities,
    median(inflacion_12m) OVER (PARTITION BY fecha) AS median_12m
FROM sums
