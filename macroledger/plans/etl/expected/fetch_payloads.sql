WITH judged AS (
    SELECT
        r.*,
        http_status,
        body,
        CASE
            WHEN descargado_en IS NULL OR descargado_en > requested_at + INTERVAL 30 SECOND THEN 'timeout'
            WHEN http_status IS NULL THEN 'network_error'
            WHEN http_status >= 400 THEN 'http_error'
            ELSE 'fetched'
        END AS outcome
    FROM fetch_requests r
    LEFT JOIN (SELECT DISTINCT * FROM payloads) USING (request_id)
)
SELECT
    request_id,
    entity,
    serie_id,
    coalesce(date_start, DATE '2015-01-01') AS date_start,
    coalesce(date_end, timezone('UTC', requested_at)::DATE) AS date_end,
    outcome,
    IF(outcome = 'timeout', NULL, http_status) AS http_status,
    IF(outcome = 'fetched', body, NULL) AS body
FROM judged
