-- Each month's collections as known at its close, 30 and 90 days later, and now.
SELECT
    date_trunc('month', fecha_pago)::DATE AS mes,
    moneda,
    sum(if(retraso <= 0, monto_pagado, 0)) AS al_cierre,
    sum(if(retraso <= 30, monto_pagado, 0)) AS a_30_dias,
    sum(if(retraso <= 90, monto_pagado, 0)) AS a_90_dias,
    sum(monto_pagado) AS total,
    count(*) AS n_pagos,
    count(*) FILTER (retraso > 0) AS n_tardios,
    greatest(max(retraso), 0) AS retraso_max
FROM (SELECT *, dia_carga - last_day(fecha_pago) AS retraso FROM loaded_payments)
WHERE monto_pagado IS NOT NULL AND fecha_pago IS NOT NULL
GROUP BY ALL
