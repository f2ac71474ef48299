WITH series AS (
    SELECT
        entity,
        indicador,
        fecha,
        valor,
        n AS place,
        n = max(n) OVER (PARTITION BY request_id, indicador, last_day(fecha)) AS ends_month
    FROM {{accepted_response_rows}}
    WHERE is_new
    UNION ALL
    SELECT entity, indicador, fecha, valor, NULL, NULL FROM {{usable_stored_values}}
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity, indicador ORDER BY fecha, valor, place) AS n
    FROM series
    JOIN series_catalog USING (indicador)
),
measured AS (
    SELECT
        table_name,
        entity,
        fecha,
        valor,
        IF(profile = 'daily_unit', ends_month, NULL) AS flag,
        {{>profile_measures}}
    FROM numbered
    WINDOW w AS (PARTITION BY entity, indicador ORDER BY n)
    QUALIFY place IS NOT NULL
)
SELECT * EXCLUDE (flag) REPLACE (flag AS es_fin_de_mes) FROM measured
