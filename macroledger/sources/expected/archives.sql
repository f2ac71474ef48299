SELECT
    blob_name,
    entity,
    regexp_extract(blob_name, '/raw/([^/]+)/(\d{8}_\d{6})\.json$', 1) AS indicador,
    regexp_extract(blob_name, '/raw/([^/]+)/(\d{8}_\d{6})\.json$', 2) AS run_stamp,
    IF(json_valid(body), body, NULL) AS document,
    json_extract(document, '$[*]') AS records
FROM snapshot_files
WHERE run_stamp <> '' AND json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
