WITH elements AS (
    SELECT
        * EXCLUDE (obs),
        unnest(json_extract(obs, '$[*]')) AS element,
        unnest(range(json_array_length(obs)::BIGINT))::INT AS pos
    FROM {{classified_responses}}
    WHERE status = 'ok'
)
SELECT
    *,
    element ->> '$.indexDateString' AS date_text,
    element ->> '$.value' AS value_text,
    replace(regexp_replace(value_text, '^ +| +$', '', 'g'), ',', '.') AS number_text,
    CASE WHEN regexp_full_match(date_text, '\d{1,2}-\d{1,2}-\d{4}') AND right(date_text, 4) <> '0000'
        THEN try_strptime(date_text, '%d-%m-%Y')::DATE END AS fecha,
    CASE WHEN regexp_full_match(number_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(number_text AS DOUBLE)) THEN try_cast(number_text AS DOUBLE) END AS valor
FROM elements
