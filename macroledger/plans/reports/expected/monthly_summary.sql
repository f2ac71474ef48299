WITH numbered AS (
    SELECT
        *,
        IF(indicador = 'ipc_variacion_mensual', 'monthly_rate', 'monthly_index') AS profile,
        row_number() OVER (PARTITION BY entity, indicador ORDER BY fecha) AS n
    FROM {{one_per_date}}
    WHERE indicador IN ('ipc_variacion_mensual', 'imacec_mensual')
),
measured AS (
    SELECT
        *,
        {{>profile_measures}}
    FROM numbered
    WINDOW w AS (PARTITION BY entity, indicador ORDER BY n)
),
month_ends AS (
    SELECT entity, indicador, last_day(fecha) AS month_end, arg_max(valor, fecha) AS valor
    FROM {{one_per_date}}
    GROUP BY ALL
)
SELECT
    ipc.entity,
    ipc.fecha,
    year(ipc.fecha) AS anio,
    month(ipc.fecha) AS mes,
    monthname(ipc.fecha) AS mes_nombre,
    ipc.valor AS ipc_variacion_mensual,
    ipc.variacion_anual AS ipc_variacion_anual,
    imacec.valor AS indice_imacec,
    imacec.variacion_anual_pct AS imacec_variacion_anual,
    uf.valor AS uf_fin_mes,
    dolar.valor AS dolar_fin_mes
FROM measured ipc
LEFT JOIN measured imacec
    ON imacec.indicador = 'imacec_mensual' AND imacec.entity = ipc.entity AND imacec.fecha = ipc.fecha
LEFT JOIN month_ends uf
    ON uf.indicador = 'uf_diario' AND uf.entity = ipc.entity AND uf.month_end = last_day(ipc.fecha)
LEFT JOIN month_ends dolar
    ON dolar.indicador = 'dolar_observado' AND dolar.entity = ipc.entity AND dolar.month_end = last_day(ipc.fecha)
WHERE ipc.indicador = 'ipc_variacion_mensual'
