WITH points AS (
    SELECT
        entity,
        indicador,
        fecha,
        min(descargado_en) AS released_at,
        arg_max(valor, descargado_en) - arg_min(valor, descargado_en) AS revision
    FROM {{sightings}}
    GROUP BY ALL
)
SELECT
    entity,
    indicador,
    count(*) AS n_releases,
    count(*) FILTER (revision <> 0) AS n_revised,
    avg(abs(revision)) AS mean_abs_revision,
    max(abs(revision)) AS max_abs_revision,
    median(timezone('UTC', released_at)::DATE - fecha)::DOUBLE AS median_delay_days
FROM (SELECT * FROM points QUALIFY released_at > min(released_at) OVER (PARTITION BY entity, indicador))
GROUP BY ALL
