SELECT
    blob_name,
    entity,
    indicador,
    run_stamp,
    try_cast(regexp_extract(record ->> '$.fecha', '^\d{4}-\d{2}-\d{2}') AS DATE) AS fecha,
    CASE WHEN json_type(record, '$.valor') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN try_cast(record ->> '$.valor' AS DOUBLE) END AS valor
FROM (SELECT * EXCLUDE (document, records), unnest(records) AS record FROM {{archives}})
