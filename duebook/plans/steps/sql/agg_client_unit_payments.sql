SELECT
    cliente, unidad,
    coalesce(sum(monto), 0) AS total_pagado,
    max(fecha_pago) AS ultima_fecha_pago
FROM pagos_cliente
WHERE cliente IS NOT NULL AND unidad IS NOT NULL
GROUP BY ALL
