WITH accepted AS (
    SELECT
        table_name,
        profile,
        e.entity,
        indicador,
        fecha,
        valor,
        row_number() OVER (PARTITION BY request_id, indicador ORDER BY fecha, valor) AS n
    FROM {{extract_all}} e
    JOIN {{newest_responses}} USING (request_id, indicador)
    WHERE fecha >= DATE '2020-01-01' AND table_name IS NOT NULL
        AND profile IN ('monthly_rate', 'daily_unit', 'daily_price', 'monthly_index')
    QUALIFY max(fecha) OVER (PARTITION BY request_id) <= timezone('UTC', e.descargado_en)::DATE
)
SELECT
    table_name,
    entity,
    fecha,
    year(fecha) AS anio,
    month(fecha) AS mes,
    IF(profile LIKE 'monthly%', monthname(fecha), NULL) AS mes_nombre,
    valor,
    {{>profile_measures}}
FROM accepted
WINDOW w AS (PARTITION BY entity, indicador ORDER BY n)
