WITH calendar AS (
    SELECT entity, indicador, min(fecha) + unnest(range(max(fecha) - min(fecha) + 1))::INT AS fecha
    FROM {{current_values}}
    WHERE indicador IN ('uf_diario', 'dolar_observado')
    GROUP BY entity, indicador
)
SELECT c.*, valor, v.fecha AS source_date, v.fecha <> c.fecha AS is_filled
FROM calendar c
ASOF JOIN {{current_values}} v ON v.entity = c.entity AND v.indicador = c.indicador AND c.fecha >= v.fecha
