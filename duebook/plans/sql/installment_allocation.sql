-- What each collection gives to each installment, from all pairs within a contract.
SELECT
    codigo_proforma, fila_id, cuota_id,
    least(debido, cobrado) - greatest(debido - monto_programado, cobrado - monto_pagado)
        AS monto_aplicado,
    fecha_pago - fecha_vcto AS dias_atraso
FROM schedules
JOIN collections USING (codigo_proforma)
WHERE monto_aplicado > 0
UNION ALL
SELECT codigo_proforma, fila_id, NULL, least(monto_pagado, cobrado - debido), NULL
FROM collections
JOIN (SELECT codigo_proforma, max(debido) AS debido FROM schedules GROUP BY ALL)
    USING (codigo_proforma)
WHERE cobrado > debido
