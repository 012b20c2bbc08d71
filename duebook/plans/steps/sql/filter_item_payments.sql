SELECT codigo_proforma, tipo_item, codigo_item, fila_id, fecha_pago, monto_pagado
FROM typed_payments
WHERE tipo_item IS NOT NULL AND codigo_item IS NOT NULL
