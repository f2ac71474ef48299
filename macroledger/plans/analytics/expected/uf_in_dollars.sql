SELECT
    uf.entity,
    uf.fecha,
    uf.valor AS valor_uf,
    dolar.fecha AS rate_date,
    dolar.valor AS valor_dolar,
    uf.valor / dolar.valor AS uf_en_dolares
FROM (SELECT * FROM {{current_values}} WHERE indicador = 'uf_diario') uf
ASOF LEFT JOIN (SELECT * FROM {{current_values}} WHERE indicador = 'dolar_observado' AND valor > 0) dolar
    ON dolar.entity = uf.entity AND uf.fecha >= dolar.fecha
