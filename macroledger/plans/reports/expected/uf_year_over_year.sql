SELECT
    now.entity,
    now.anio,
    now.mes,
    now.valor_uf AS uf_fin_mes,
    earlier.valor_uf AS uf_anio_anterior,
    (uf_fin_mes / nullif(uf_anio_anterior, 0) - 1) * 100 AS variacion_anual_pct
FROM {{uf_month_end}} now
LEFT JOIN {{uf_month_end}} earlier
    ON earlier.entity = now.entity AND earlier.anio = now.anio - 1 AND earlier.mes = now.mes
