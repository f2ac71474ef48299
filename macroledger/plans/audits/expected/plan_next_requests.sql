WITH needs (profile, n) AS (
    VALUES ('monthly_rate', 11), ('daily_unit', 1), ('daily_price', 29), ('monthly_index', 12)
),
series AS (
    SELECT *
    FROM (SELECT DISTINCT entity FROM stored_values), (SELECT * FROM series_catalog JOIN needs USING (profile))
    WHERE table_name IS NOT NULL
),
stored AS (
    SELECT entity, indicador, list(fecha ORDER BY fecha DESC) AS dates FROM {{one_per_date}} GROUP BY ALL
)
SELECT entity, indicador, serie_id, coalesce(dates[n], DATE '2015-01-01') AS date_start, DATE '2024-12-31' AS date_end
FROM series
LEFT JOIN stored USING (entity, indicador)
WHERE dates IS NULL OR dates[1] < DATE '2024-12-31'
