SELECT entity, descargado_en, fecha, anio, mes, valor AS valor_dolar, variacion_diaria_pct, promedio_30d
FROM {{download_measures}}
WHERE indicador = 'dolar_observado'
