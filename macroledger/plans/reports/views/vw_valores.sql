-- The stored rows on which every report rests: those with a date and a finite value.
SELECT entity, indicador, fecha, valor
FROM {stored}
WHERE fecha IS NOT NULL AND abs(valor) < double('Infinity')
