WITH series AS (
    SELECT
        r.entity,
        r.indicador,
        r.status AS response_status,
        profile,
        table_name,
        timezone('UTC', r.descargado_en)::DATE AS response_day,
        count(fecha) AS n_rows,
        min(fecha) AS first_date,
        max(fecha) AS last_date,
        count(fecha) FILTER (mark IS NULL OR fecha > mark) AS later_rows
    FROM {{newest_responses}} r
    LEFT JOIN (SELECT entity, indicador, max(fecha) AS mark FROM stored_values GROUP BY ALL) USING (entity, indicador)
    LEFT JOIN {{extract_all}} e ON e.request_id = r.request_id AND e.indicador = r.indicador
    GROUP BY ALL
)
SELECT
    entity,
    indicador,
    CASE
        WHEN response_status IN ('http_error', 'bad_body') THEN 'error'
        WHEN n_rows = 0 THEN 'no_data'
        WHEN coalesce(profile, '') NOT IN ('monthly_rate', 'daily_unit', 'daily_price', 'monthly_index')
            THEN 'no_transform'
        WHEN last_date > response_day THEN 'rejected'
        WHEN table_name IS NULL THEN 'no_table'
        ELSE 'ok'
    END AS status,
    n_rows,
    first_date,
    last_date,
    IF(status = 'ok', later_rows, 0) AS new_rows
FROM series
