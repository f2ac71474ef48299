SELECT
    entity,
    indicador,
    grain,
    date_trunc(grain, fecha)::DATE AS period_start,
    count(*) AS n_obs,
    arg_min(valor, fecha) AS opening,
    arg_max(valor, fecha) AS closing,
    min(valor) AS minimum,
    max(valor) AS maximum,
    sum(valor::DECIMAL(18, 6))::DOUBLE / count(*) AS mean
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM {{one_per_date}})
GROUP BY ALL
