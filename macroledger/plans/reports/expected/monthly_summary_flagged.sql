WITH month_ends AS (
    SELECT entity, last_day(fecha) AS month_end, last(valor ORDER BY fecha, valor) AS valor
    FROM {{load_all}}
    WHERE table_name = 'dolar_diario'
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
FROM {{load_all}} ipc
LEFT JOIN {{load_all}} imacec
    ON imacec.table_name = 'imacec_mensual' AND imacec.entity = ipc.entity AND imacec.fecha = ipc.fecha
LEFT JOIN {{load_all}} uf
    ON uf.table_name = 'uf_diario' AND uf.es_fin_de_mes
        AND uf.entity = ipc.entity AND last_day(uf.fecha) = last_day(ipc.fecha)
LEFT JOIN month_ends dolar ON dolar.entity = ipc.entity AND dolar.month_end = last_day(ipc.fecha)
WHERE ipc.table_name = 'ipc_mensual'
