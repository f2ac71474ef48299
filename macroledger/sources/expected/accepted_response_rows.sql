-- The rows of the responses that may be loaded, numbered within each, beside the mark that each response meets.
WITH accepted AS (
    SELECT
        e.*,
        profile,
        table_name,
        row_number() OVER (PARTITION BY request_id, indicador ORDER BY fecha, valor) AS n
    FROM {{extract_all}} e
    JOIN series_catalog USING (indicador)
    WHERE table_name IS NOT NULL AND profile IN ('monthly_rate', 'daily_unit', 'daily_price', 'monthly_index')
    QUALIFY max(fecha) OVER (PARTITION BY request_id) <= timezone('UTC', descargado_en)::DATE
),
runs AS (
    SELECT entity, indicador, descargado_en, request_id, max(fecha) AS last_date FROM accepted GROUP BY ALL
),
marks AS (
    SELECT
        request_id,
        indicador,
        greatest(
            (SELECT max(fecha) FROM stored_values s WHERE s.entity = r.entity AND s.indicador = r.indicador),
            (SELECT max(last_date) FROM runs e WHERE e.entity = r.entity AND e.indicador = r.indicador
                AND (e.descargado_en, e.request_id) < (r.descargado_en, r.request_id))
        ) AS mark
    FROM runs r
)
SELECT *, mark IS NULL OR fecha > mark AS is_new FROM accepted JOIN marks USING (request_id, indicador)
