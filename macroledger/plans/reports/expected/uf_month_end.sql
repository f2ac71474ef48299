SELECT entity, year(fecha) AS anio, month(fecha) AS mes, fecha, valor AS valor_uf
FROM {{one_per_date}}
WHERE indicador = 'uf_diario'
QUALIFY fecha = max(fecha) OVER (PARTITION BY entity, last_day(fecha))
