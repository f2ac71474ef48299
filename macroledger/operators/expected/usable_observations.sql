SELECT * FROM observations WHERE fecha IS NOT NULL AND isfinite(valor)
