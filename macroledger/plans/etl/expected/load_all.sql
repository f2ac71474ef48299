SELECT * EXCLUDE (profile, indicador, descargado_en) FROM {{loaded_rows}}
