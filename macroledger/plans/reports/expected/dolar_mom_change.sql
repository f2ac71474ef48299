SELECT
    now.entity,
    now.fecha,
    now.dolar_promedio,
    earlier.dolar_promedio AS dolar_anterior,
    (now.dolar_promedio - dolar_anterior) / nullif(dolar_anterior, 0) * 100 AS variacion_mom_pct
FROM {{dolar_monthly_stats}} now
LEFT JOIN {{dolar_monthly_stats}} earlier
    ON earlier.entity = now.entity AND earlier.fecha = now.fecha - INTERVAL 1 MONTH
