-- Each reversal with the payment it cancels.
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY codigo_proforma, referencia, monto_pagado ORDER BY cargado_en, fila_id
        ) AS turno
    FROM typed_payments
)
SELECT
    reversal.fila_id, reversal.codigo_proforma, reversal.referencia, reversal.monto_pagado,
    original.fila_id AS original_id,
    reversal.fecha_pago - original.fecha_pago AS dias
FROM ranked AS reversal
LEFT JOIN ranked AS original
    ON original.codigo_proforma = reversal.codigo_proforma
    AND original.referencia = reversal.referencia
    AND original.monto_pagado = -reversal.monto_pagado
    AND original.turno = reversal.turno
WHERE reversal.monto_pagado < 0
