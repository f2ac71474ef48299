-- The monthly summary from twelve months before the current one onwards, newest first.
SELECT *
FROM {vw_resumen_mensual}
WHERE fecha >= add_months(trunc({as_of}, 'month'), -12)
ORDER BY entity, fecha DESC
