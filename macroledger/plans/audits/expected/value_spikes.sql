WITH framed AS (
    SELECT
        *,
        list_sort(list(valor) OVER (
            PARTITION BY entity, indicador ORDER BY fecha ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
        )) AS nearby
    FROM {{current_values}}
    WHERE indicador IN ('uf_diario', 'dolar_observado')
)
SELECT
    entity,
    indicador,
    fecha,
    valor,
    (nearby[(len(nearby) + 1) // 2] + nearby[len(nearby) // 2 + 1]) / 2 AS local_median
FROM framed
WHERE abs(valor - local_median) > abs(local_median) / 2
