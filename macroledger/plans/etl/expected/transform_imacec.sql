SELECT entity, descargado_en, fecha, anio, mes, mes_nombre, valor AS indice_imacec, variacion_anual_pct
FROM {{download_measures}}
WHERE indicador = 'imacec_mensual'
