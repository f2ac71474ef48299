SELECT
    entity,
    indicador,
    descargado_en,
    fecha,
    valor,
    IF(profile = 'monthly_rate', variacion_anual, NULL) AS variacion_anual,
    IF(profile LIKE 'daily%', variacion_diaria_pct, NULL) AS variacion_diaria_pct,
    IF(profile = 'daily_unit', es_fin_de_mes, NULL) AS es_fin_de_mes,
    IF(profile = 'daily_price', promedio_30d, NULL) AS promedio_30d,
    IF(profile = 'monthly_index', variacion_anual_pct, NULL) AS variacion_anual_pct
FROM {{download_measures}}
JOIN {{download_checks}} USING (entity, indicador, descargado_en)
JOIN series_catalog USING (indicador)
WHERE passed AND profile IN ('monthly_rate', 'daily_unit', 'daily_price', 'monthly_index')
