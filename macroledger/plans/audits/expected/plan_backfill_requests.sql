WITH starts AS (
    SELECT entity, indicador, last_before
    FROM {{series_gaps}}
    WINDOW w AS (PARTITION BY entity, indicador ORDER BY last_before)
    QUALIFY coalesce(last_before - lag(first_after) OVER w > 31, true)
)
SELECT
    g.entity,
    g.indicador,
    serie_id,
    s.last_before + 1 AS date_start,
    max(first_after) - 1 AS date_end,
    count(*) AS n_gaps,
    sum(n_missing)::BIGINT AS n_missing
FROM {{series_gaps}} g
JOIN series_catalog USING (indicador)
ASOF JOIN starts s ON s.entity = g.entity AND s.indicador = g.indicador AND g.last_before >= s.last_before
GROUP BY ALL
