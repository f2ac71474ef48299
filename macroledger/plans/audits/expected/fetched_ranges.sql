-- A joined range starts at each start date that no earlier range reaches.
WITH ranges AS (
    SELECT entity, serie_id, date_start, date_end
    FROM {{fetch_payloads}}
    WHERE date_start <= date_end
        AND request_id IN (SELECT request_id FROM {{classified_responses}} WHERE status IN ('ok', 'no_data'))
),
starts AS (
    SELECT DISTINCT entity, serie_id, date_start AS covered_from
    FROM ranges r
    WHERE NOT EXISTS (
        SELECT 1
        FROM ranges e
        WHERE e.entity = r.entity AND e.serie_id = r.serie_id
            AND e.date_start < r.date_start AND e.date_end + 1 >= r.date_start
    )
)
SELECT r.entity, r.serie_id, covered_from, max(date_end) AS covered_to, count(*) AS n_requests
FROM ranges r
ASOF JOIN starts s ON s.entity = r.entity AND s.serie_id = r.serie_id AND r.date_start >= s.covered_from
GROUP BY ALL
