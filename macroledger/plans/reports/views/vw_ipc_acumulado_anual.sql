-- The plain sum of each year's monthly rates. It is rounded as a decimal, so ties go away from zero.
-- Rates too large for a decimal are whole numbers, and are summed on their own.
WITH rates AS (
    SELECT *, try_cast(valor AS DECIMAL(28, 6)) AS rate FROM {vw_valores} WHERE indicador = 'ipc_variacion_mensual'
)
SELECT
    entity,
    bigint(year(fecha)) AS anio,
    double(round(coalesce(sum(rate), 0), 2)) + sum(IF(rate IS NULL, valor, 0)) AS inflacion_anual_pct,
    count(*) AS meses_con_dato
FROM rates
GROUP BY ALL
ORDER BY entity, anio
