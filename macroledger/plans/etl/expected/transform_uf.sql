SELECT entity, descargado_en, fecha, anio, mes, valor AS valor_uf, variacion_diaria_pct, es_fin_de_mes
FROM {{download_measures}}
WHERE indicador = 'uf_diario'
