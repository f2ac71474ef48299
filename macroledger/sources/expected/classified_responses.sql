WITH parsed AS (
    SELECT DISTINCT *, json_extract(IF(json_valid(body), body, NULL), '$.Series.Obs') AS obs FROM payloads
)
SELECT
    request_id,
    entity,
    serie_id,
    descargado_en,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN obs IS NULL OR json_type(obs) NOT IN ('NULL', 'ARRAY') THEN 'bad_body'
        WHEN json_array_length(obs) = 0 THEN 'no_data'
        ELSE 'ok'
    END AS status,
    obs
FROM parsed
