SELECT
    timezone('UTC', date_trunc('hour', timezone('UTC', descargado_en))) AS hour_start,
    serie_id,
    count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'no_data') AS n_no_data,
    count(*) FILTER (status = 'bad_body') AS n_bad_body,
    count(*) FILTER (status = 'http_error') AS n_http_error,
    coalesce(sum(n_obs), 0)::BIGINT AS n_obs
FROM {{payload_status}}
GROUP BY ALL
