SELECT
    indicador,
    '20241231_235959' AS run_stamp,
    entity,
    descargado_en,
    fecha,
    year(fecha) AS anio,
    month(fecha) AS mes,
    IF(profile LIKE 'monthly%', monthname(fecha), NULL) AS mes_nombre,
    valor,
    IF(isfinite(variacion_anual), variacion_anual, NULL) AS variacion_anual,
    IF(isfinite(variacion_diaria_pct), variacion_diaria_pct, NULL) AS variacion_diaria_pct,
    es_fin_de_mes,
    IF(isfinite(promedio_30d), promedio_30d, NULL) AS promedio_30d,
    IF(isfinite(variacion_anual_pct), variacion_anual_pct, NULL) AS variacion_anual_pct
FROM {{transform_all}}
JOIN series_catalog USING (indicador)
WHERE table_name IS NOT NULL
