WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY entity, indicador ORDER BY fecha) AS n,
        row_number() OVER (PARTITION BY entity, indicador, valor ORDER BY fecha) AS n_alike,
        count(*) OVER (PARTITION BY entity, indicador) AS total
    FROM {{current_values}}
    WHERE indicador IN ('uf_diario', 'dolar_observado')
)
SELECT
    entity,
    indicador,
    min(fecha) AS first_date,
    max(fecha) AS last_date,
    valor,
    count(*) AS n_rows,
    count(*) / total AS share_of_series,
    max(n) = total AS ongoing
FROM numbered
GROUP BY entity, indicador, valor, total, n - n_alike
HAVING count(*) >= 10
