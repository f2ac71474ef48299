SELECT entity, descargado_en, fecha, anio, mes, mes_nombre, valor AS variacion_mensual, variacion_anual
FROM {{download_measures}}
WHERE indicador = 'ipc_variacion_mensual'
