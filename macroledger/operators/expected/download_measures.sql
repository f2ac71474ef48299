-- Every measure on every usable row, whatever its profile. Numbering the rows first keeps copies in one order.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity, indicador, descargado_en ORDER BY fecha, valor) AS n
    FROM {{usable_observations}}
)
SELECT
    *,
    year(fecha) AS anio,
    month(fecha) AS mes,
    monthname(fecha) AS mes_nombre,
    IF(n >= 12, round_even((sum(valor::DECIMAL(18, 6)) OVER (w ROWS 11 PRECEDING))::DOUBLE * 100, 0) / 100, NULL)
        AS variacion_anual,
    round_even((valor / nullif(lag(valor) OVER w, 0) - 1) * 100 * 10000, 0) / 10000 AS variacion_diaria_pct,
    last_day(fecha) IS DISTINCT FROM last_day(lead(fecha) OVER w) AS es_fin_de_mes,
    IF(n >= 30, round_even((sum(valor::DECIMAL(18, 6)) OVER (w ROWS 29 PRECEDING))::DOUBLE / 30 * 100, 0) / 100, NULL)
        AS promedio_30d,
    round_even((valor / nullif(lag(valor, 12) OVER w, 0) - 1) * 100 * 100, 0) / 100 AS variacion_anual_pct,
    valor - lag(valor, 4) OVER w AS variacion_anual_pp
FROM numbered
WINDOW w AS (PARTITION BY entity, indicador, descargado_en ORDER BY n)
