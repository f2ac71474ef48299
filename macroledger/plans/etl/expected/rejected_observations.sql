SELECT
    request_id,
    pos,
    entity,
    serie_id,
    CASE WHEN valor IS NOT NULL THEN 'bad_date' WHEN fecha IS NOT NULL THEN 'bad_value' ELSE 'bad_both' END AS reason,
    IF(fecha IS NULL, date_text, NULL) AS date_text,
    IF(valor IS NULL, value_text, NULL) AS value_text
FROM {{response_elements}}
WHERE fecha IS NULL OR valor IS NULL
