-- What each contract was paid in currencies other than the local one.
SELECT
    codigo_proforma, proyecto, precio, moneda,
    count(*) AS n_pagos,
    sum(monto_pagado) AS monto,
    monto / nullif(precio, 0) AS parte_del_precio
FROM contract_book
JOIN typed_payments USING (codigo_proforma)
WHERE moneda <> 'PEN' AND monto_pagado IS NOT NULL
GROUP BY codigo_proforma, proyecto, precio, moneda
