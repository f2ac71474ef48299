SELECT entity, descargado_en, fecha, anio, quarter(fecha) AS trimestre, valor AS tasa_desempleo, variacion_anual_pp
FROM {{download_measures}}
JOIN {{download_checks}} USING (entity, indicador, descargado_en)
WHERE indicador = 'desempleo_trimestral' AND passed
