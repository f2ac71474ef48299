SELECT * FROM stored_values WHERE fecha IS NOT NULL AND isfinite(valor)
