WITH falling AS (
    SELECT entity, fecha, (indice_imacec / indice_anterior - 1) * 100 AS change
    FROM {{imacec_calendar_yoy}}
    WHERE indice_imacec > 0 AND indice_anterior > 0 AND change < 0
),
starts AS (
    SELECT entity, fecha AS first_month
    FROM falling
    QUALIFY lag(fecha) OVER (PARTITION BY entity ORDER BY fecha) IS DISTINCT FROM fecha - INTERVAL 1 MONTH
)
SELECT f.entity, first_month, max(fecha) AS last_month, count(*) AS n_months, min(change) AS worst_pct
FROM falling f
ASOF JOIN starts s ON s.entity = f.entity AND f.fecha >= s.first_month
GROUP BY ALL
