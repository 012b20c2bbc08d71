-- Receipts without a payment of the same contract and amount within three days.
SELECT
    cliente, unidad, monto, fecha_pago,
    count(*) AS n_recibos,
    $run_date - fecha_pago AS dias_en_espera
FROM pagos_cliente AS receipt
WHERE NOT EXISTS (
    SELECT 1 FROM typed_payments AS payment
    WHERE codigo_proforma = unidad AND monto_pagado = monto
        AND abs(payment.fecha_pago - receipt.fecha_pago) <= 3
)
GROUP BY cliente, unidad, monto, fecha_pago
