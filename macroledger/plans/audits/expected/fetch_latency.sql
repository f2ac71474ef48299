WITH waits AS (
    SELECT
        serie_id,
        timezone('UTC', requested_at)::DATE AS request_day,
        (epoch_us((SELECT min(descargado_en) FROM payloads p WHERE p.request_id = r.request_id))
            - epoch_us(requested_at)) / 1e6 AS waited
    FROM fetch_requests r
)
SELECT
    serie_id,
    request_day,
    count(*) AS n_requests,
    count(waited) AS n_answered,
    count(*) FILTER (waited <= 1) AS n_within_1s,
    count(*) FILTER (waited <= 5) AS n_within_5s,
    count(*) FILTER (waited <= 30) AS n_within_30s,
    avg(waited) AS mean_seconds,
    max(waited) AS max_seconds
FROM waits
GROUP BY ALL
