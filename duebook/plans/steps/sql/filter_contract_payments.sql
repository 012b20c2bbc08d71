SELECT codigo_proforma, fila_id, fecha_pago, monto_pagado
FROM typed_payments
WHERE tipo_item IS NULL AND codigo_item IS NULL
