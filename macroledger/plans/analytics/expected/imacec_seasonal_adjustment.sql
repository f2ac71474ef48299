WITH kept AS (
    SELECT entity, fecha, valor FROM {{monthly_values}} WHERE indicador = 'imacec_mensual' AND valor > 0
),
trends AS (
    SELECT
        entity,
        k.fecha,
        k.valor,
        CASE WHEN count(*) = 13
            THEN sum(near.valor * IF(abs(date_diff('month', near.fecha, k.fecha)) = 6, 0.5, 1)) / 12
        END AS trend
    FROM kept k
    JOIN kept near USING (entity)
    WHERE abs(date_diff('month', near.fecha, k.fecha)) <= 6
    GROUP BY entity, k.fecha, k.valor
),
factors AS (
    SELECT entity, mes, ratio / avg(ratio) OVER (PARTITION BY entity) AS seasonal_factor
    FROM (SELECT entity, month(fecha) AS mes, avg(valor / trend) AS ratio FROM trends GROUP BY ALL)
    QUALIFY count(ratio) OVER (PARTITION BY entity) = 12
)
SELECT t.entity, fecha, valor AS indice_imacec, trend, seasonal_factor, valor / seasonal_factor AS adjusted
FROM trends t
LEFT JOIN factors f ON f.entity = t.entity AND f.mes = month(t.fecha)
