WITH changes AS (
    SELECT
        entity,
        fecha,
        valor AS indice,
        round_even((valor / nullif(lag(valor) OVER (PARTITION BY entity ORDER BY fecha), 0) - 1) * 100 * 10000, 0)
            / 10000 AS variacion_mensual
    FROM {{current_values}}
    WHERE indicador = 'ipc_indice'
)
SELECT
    *,
    CASE WHEN count(variacion_mensual) OVER w = 12
        THEN round_even((sum(variacion_mensual::DECIMAL(18, 6)) OVER w)::DOUBLE * 100, 0) / 100
    END AS variacion_anual
FROM changes
WINDOW w AS (PARTITION BY entity ORDER BY fecha ROWS 11 PRECEDING)
