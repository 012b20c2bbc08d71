-- The contracts active at the cutoff, and the days until they next paid, at most 90.
SELECT
    codigo_proforma,
    least(min(fecha_pago) FILTER (fecha_pago > $cutoff) - $cutoff, 90) AS dias_reales
FROM collections
WHERE codigo_proforma IN (
    SELECT codigo_proforma FROM schedules WHERE fecha_vcto BETWEEN $cutoff + 1 AND $cutoff + 90
)
GROUP BY codigo_proforma
HAVING bool_or(fecha_pago BETWEEN $cutoff - 89 AND $cutoff)
