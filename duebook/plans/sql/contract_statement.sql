-- Every contract payment in date order, with the total and the debt after it.
SELECT
    fila_id, codigo_proforma,
    row_number() OVER by_date AS orden,
    fecha_pago, monto_pagado,
    sum(monto_pagado) OVER by_date AS acumulado,
    greatest(precio - acumulado, 0) AS deuda,
    fecha_pago - lag(fecha_pago) OVER by_date AS dias_desde_anterior
FROM typed_payments
JOIN contract_book USING (codigo_proforma)
WHERE nivel = 'contrato' AND monto_pagado IS NOT NULL
WINDOW by_date AS (PARTITION BY codigo_proforma ORDER BY fecha_pago NULLS LAST, fila_id)
