SELECT
    codigo_proforma,
    coalesce(sum(monto_pagado), 0) AS total_pagado,
    count(monto_pagado) AS n_pagos,
    max(fecha_pago) AS fecha_ultimo_pago
FROM filter_contract_payments
WHERE codigo_proforma IS NOT NULL
GROUP BY ALL
