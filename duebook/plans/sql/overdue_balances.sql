-- Each receivable after the cash desk's receipts, with its days overdue.
SELECT
    cliente, unidad, tipo_item, total_por_cobrar, fecha_vencimiento,
    coalesce(sum(monto), 0) AS total_pagado,
    max(fecha_pago) AS ultima_fecha_pago,
    total_por_cobrar - total_pagado AS saldo_pendiente,
    if(fecha_vencimiento > $run_date, 0, $run_date - fecha_vencimiento) AS dias_mora
FROM receivables_report
LEFT JOIN pagos_cliente USING (cliente, unidad)
GROUP BY cliente, unidad, tipo_item, total_por_cobrar, fecha_vencimiento
