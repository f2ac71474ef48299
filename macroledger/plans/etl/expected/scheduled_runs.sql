SELECT
    table_name,
    entity,
    fecha,
    valor,
    {{>profile_measures}}
FROM {{accepted_response_rows}}
WINDOW w AS (PARTITION BY request_id, indicador ORDER BY n)
QUALIFY is_new
