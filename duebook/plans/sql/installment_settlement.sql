-- What covers each installment, when it was completed and how late.
SELECT
    cuota_id, codigo_proforma, codigo_proyecto, fecha_vcto, monto_programado,
    coalesce(sum(monto_aplicado), 0) AS cubierto,
    monto_programado - cubierto AS saldo,
    if(saldo = 0, fecha_vcto + max(dias_atraso)::INT, NULL) AS fecha_cubierta,
    greatest(coalesce(fecha_cubierta, $run_date) - fecha_vcto, 0) AS dias_mora
FROM schedules
LEFT JOIN installment_allocation USING (cuota_id, codigo_proforma)
GROUP BY cuota_id, codigo_proforma, codigo_proyecto, fecha_vcto, monto_programado
