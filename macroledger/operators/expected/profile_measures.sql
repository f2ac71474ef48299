-- A select list: the five measures of rows that have a `profile`, a row number `n` and a window `w`.
CASE WHEN profile = 'monthly_rate' AND n >= 12
    THEN round_even((sum(valor::DECIMAL(18, 6)) OVER (w ROWS 11 PRECEDING))::DOUBLE * 100, 0) / 100
END AS variacion_anual,
CASE WHEN profile LIKE 'daily%'
    THEN round_even((valor / nullif(lag(valor) OVER w, 0) - 1) * 100 * 10000, 0) / 10000
END AS variacion_diaria_pct,
CASE WHEN profile = 'daily_unit'
    THEN last_day(fecha) IS DISTINCT FROM last_day(lead(fecha) OVER w)
END AS es_fin_de_mes,
CASE WHEN profile = 'daily_price' AND n >= 30
    THEN round_even((sum(valor::DECIMAL(18, 6)) OVER (w ROWS 29 PRECEDING))::DOUBLE / 30 * 100, 0) / 100
END AS promedio_30d,
CASE WHEN profile = 'monthly_index'
    THEN round_even((valor / nullif(lag(valor, 12) OVER w, 0) - 1) * 100 * 100, 0) / 100
END AS variacion_anual_pct
