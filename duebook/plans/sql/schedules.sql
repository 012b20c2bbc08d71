-- Payable installments, each with its contract's scheduled total through it.
SELECT
    cuotas.id AS cuota_id, codigo_proforma, codigo_proyecto, fecha_vcto, monto_programado,
    sum(monto_programado) OVER (PARTITION BY codigo_proforma ORDER BY fecha_vcto, cuotas.id)
        AS debido
FROM cuotas
JOIN unidades ON unidades.id = unidad_id
WHERE codigo_proforma IS NOT NULL AND monto_programado > 0 AND fecha_vcto IS NOT NULL
    AND estado IS DISTINCT FROM 'anulado'
