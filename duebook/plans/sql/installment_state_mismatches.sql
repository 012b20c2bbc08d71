-- Installments whose state in the warehouse the payments contradict.
SELECT
    cuota_id, codigo_proforma, estado, cuotas.monto_programado, saldo,
    CASE WHEN saldo = 0 THEN 'abierta_ya_cubierta'
        WHEN cubierto = 0 THEN 'pagada_sin_cobro' ELSE 'pagada_en_parte' END AS hallazgo
FROM installment_settlement
JOIN cuotas ON id = cuota_id
WHERE if(saldo = 0, estado IN ('pendiente', 'por_cobrar'), estado = 'pagado')
