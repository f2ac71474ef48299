WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity, indicador ORDER BY fecha, valor) AS n FROM {{loaded_rows}}
)
SELECT
    table_name,
    entity,
    fecha,
    valor,
    {{>profile_measures}}
FROM numbered
WINDOW w AS (PARTITION BY entity, indicador ORDER BY n)
