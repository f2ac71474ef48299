-- Per inflation date: inflation, activity on that same date, and the month's last daily values.
-- The four indicators meet in one aggregate instead of three joins. Daily rows shrink to one per
-- month, placed on its first day, before they are shuffled.
WITH points AS (
    SELECT
        entity,
        IF(indicador IN ('uf_diario', 'dolar_observado'), trunc(fecha, 'month'), fecha) AS day,
        max(valor) FILTER (WHERE indicador = 'ipc_variacion_mensual') AS ipc,
        max(valor) FILTER (WHERE indicador = 'imacec_mensual') AS imacec,
        max(struct(fecha, valor)) FILTER (WHERE indicador = 'uf_diario') AS uf,
        max(struct(fecha, valor)) FILTER (WHERE indicador = 'dolar_observado') AS dolar
    FROM {vw_valores}
    WHERE indicador IN ('ipc_variacion_mensual', 'imacec_mensual', 'uf_diario', 'dolar_observado')
    GROUP BY entity, day
),
-- One shuffle into ranges of entities, and one sort, serve both windows and the final order.
ranged AS (
    SELECT /*+ REPARTITION_BY_RANGE(entity) */ *, try_cast(ipc AS DECIMAL(28, 6)) AS rate FROM points
),
with_other_indicators AS (
    SELECT
        entity,
        day,
        ipc,
        rate,
        imacec,
        lag(imacec, 12) IGNORE NULLS OVER so_far AS earlier_imacec,
        last(uf) IGNORE NULLS OVER so_far AS latest_uf,
        last(dolar) IGNORE NULLS OVER so_far AS latest_dolar
    FROM ranged
    WINDOW so_far AS (PARTITION BY entity ORDER BY day)
),
with_annual_sum AS (
    -- Rates too large for a decimal are summed on their own.
    SELECT
        *,
        count(*) OVER twelve_rates AS n_rates,
        double(coalesce(sum(rate) OVER twelve_rates, 0)) + sum(IF(rate IS NULL, ipc, 0)) OVER twelve_rates AS rate_sum
    FROM with_other_indicators
    WHERE ipc IS NOT NULL
    WINDOW twelve_rates AS (PARTITION BY entity ORDER BY day ROWS 11 PRECEDING)
)
SELECT
    entity,
    day AS fecha,
    bigint(year(day)) AS anio,
    bigint(month(day)) AS mes,
    date_format(day, 'MMMM') AS mes_nombre,
    ipc AS ipc_variacion_mensual,
    IF(n_rates = 12, rint(rate_sum * 100) / 100 + 0d, NULL) AS ipc_variacion_anual,
    imacec AS indice_imacec,
    rint((try_divide(imacec, earlier_imacec) - 1) * 100 * 100) / 100 + 0d AS imacec_variacion_anual,
    IF(last_day(latest_uf.fecha) = last_day(day), latest_uf.valor, NULL) AS uf_fin_mes,
    IF(last_day(latest_dolar.fecha) = last_day(day), latest_dolar.valor, NULL) AS dolar_fin_mes
FROM with_annual_sum
ORDER BY entity, fecha
