WITH compared AS (
    SELECT entity, indicador, fecha, s.valor AS stored, c.valor AS source
    FROM {{one_per_date}} s
    FULL JOIN {{current_values}} c USING (entity, indicador, fecha)
)
SELECT
    entity,
    indicador,
    count(*) FILTER (stored = source) AS n_equal,
    count(*) FILTER (stored <> source) AS n_revised,
    count(*) FILTER (source IS NULL) AS n_only_stored,
    count(*) FILTER (stored IS NULL AND fecha < mark) AS n_backfilled,
    count(*) FILTER (stored IS NULL AND fecha > mark) AS n_pending,
    max(abs(stored - source)) FILTER (stored <> source) AS max_abs_diff
FROM compared
JOIN (SELECT entity, indicador, max(fecha) AS mark FROM {{one_per_date}} GROUP BY ALL) USING (entity, indicador)
GROUP BY ALL
