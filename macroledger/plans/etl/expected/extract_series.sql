SELECT request_id, pos, entity, fecha, valor, serie_id, descargado_en
FROM {{response_elements}}
WHERE fecha IS NOT NULL AND valor IS NOT NULL
