WITH judged AS (
    SELECT r.*, coalesce(status IN ('http_error', 'bad_body'), true) AS failed
    FROM fetch_requests r
    LEFT JOIN {{classified_responses}} USING (request_id)
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY entity, serie_id ORDER BY requested_at, request_id) AS n,
        row_number() OVER (PARTITION BY entity, serie_id, failed ORDER BY requested_at, request_id) AS n_alike,
        count(*) OVER (PARTITION BY entity, serie_id) AS total
    FROM judged
)
SELECT
    arg_min(request_id, n) AS first_request_id,
    entity,
    serie_id,
    min(requested_at) AS first_at,
    max(requested_at) AS last_at,
    count(*) AS n_failed,
    bool_or(n = total) AS ongoing
FROM numbered
WHERE failed
GROUP BY entity, serie_id, n - n_alike
HAVING count(*) >= 2
