WITH pairs AS (
    SELECT
        entity,
        indicador,
        profile,
        lag(fecha) OVER (PARTITION BY entity, indicador ORDER BY fecha) AS last_before,
        fecha AS first_after
    FROM {{one_per_date}}
    JOIN series_catalog USING (indicador)
),
missing_days AS (
    SELECT *, last_before + unnest(range(1, first_after - last_before))::INT AS missing FROM pairs
)
SELECT
    entity,
    indicador,
    last_before,
    first_after,
    count(DISTINCT CASE
        WHEN profile = 'daily_unit' THEN missing
        WHEN profile = 'daily_price' AND isodow(missing) <= 5 THEN missing
        WHEN profile IN ('monthly_rate', 'monthly_index')
            AND last_day(missing) NOT IN (last_day(last_before), last_day(first_after)) THEN last_day(missing)
    END) AS n_missing
FROM missing_days
GROUP BY ALL
HAVING n_missing > 0
