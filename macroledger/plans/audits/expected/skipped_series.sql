SELECT
    entity,
    indicador,
    CASE
        WHEN c.serie_id IS NULL THEN 'not_in_catalog'
        WHEN coalesce(profile, '') NOT IN ('monthly_rate', 'daily_unit', 'daily_price', 'monthly_index')
            THEN 'no_transform'
        WHEN table_name IS NULL THEN 'no_table'
    END AS reason,
    count(*) AS n_rows,
    count(DISTINCT descargado_en) AS n_downloads
FROM observations
LEFT JOIN series_catalog c USING (indicador)
WHERE reason IS NOT NULL
GROUP BY ALL
