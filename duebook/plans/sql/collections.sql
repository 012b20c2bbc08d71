-- Money received by the run date, each payment with its contract's total through it.
SELECT
    fila_id, codigo_proforma, fecha_pago, monto_pagado,
    sum(monto_pagado) OVER (PARTITION BY codigo_proforma ORDER BY fecha_pago, fila_id) AS cobrado
FROM typed_payments
WHERE monto_pagado > 0 AND fecha_pago <= $run_date
