-- Money held beyond a contract's price, or on a contract that was called off.
WITH called_off AS (
    SELECT codigo_proforma FROM procesos WHERE estado IN ('Anulado', 'Desistido')
    EXCEPT
    SELECT codigo_proforma FROM procesos
    WHERE estado = 'Activo' AND lower(nombre) IN ('separación', 'separacion', 'venta')
),
candidates AS (
    SELECT codigo_proforma, 'sobrepago' AS motivo, precio FROM contract_book WHERE precio > 0
    UNION ALL
    SELECT codigo_proforma, 'anulado', 0 FROM called_off
)
SELECT codigo_proforma, motivo, precio, sum(monto_pagado) AS pagado, pagado - precio AS por_devolver
FROM candidates
JOIN pagos USING (codigo_proforma)
GROUP BY codigo_proforma, motivo, precio
HAVING pagado > precio
