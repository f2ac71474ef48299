WITH runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY entity, indicador, fecha ORDER BY descargado_en)
            - row_number() OVER (PARTITION BY entity, indicador, fecha, valor ORDER BY descargado_en) AS run
    FROM {{sightings}}
),
versions AS (
    SELECT entity, indicador, fecha, valor, run, min(descargado_en) AS known_from, count(*) AS n_sightings
    FROM runs
    GROUP BY ALL
)
SELECT
    entity,
    indicador,
    fecha,
    row_number() OVER w AS version_no,
    valor,
    known_from,
    lead(known_from) OVER w AS known_until,
    n_sightings
FROM versions
WINDOW w AS (PARTITION BY entity, indicador, fecha ORDER BY known_from)
