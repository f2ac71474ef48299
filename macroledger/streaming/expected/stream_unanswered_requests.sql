SELECT request_id, entity, serie_id, requested_at
FROM fetch_requests r
WHERE NOT EXISTS (
    SELECT 1
    FROM payloads p
    WHERE p.request_id = r.request_id AND descargado_en BETWEEN requested_at AND requested_at + INTERVAL 30 SECOND
)
