-- Each project's cash in the five months after the cutoff, from contracts signed by then.
WITH months AS (
    SELECT *, ($cutoff + 1 + to_months(unnest([0, 1, 2, 3, 4])))::DATE AS mes
    FROM contract_book
    WHERE fecha_minuta <= $cutoff
)
SELECT
    proyecto, mes,
    sum(if(last_day(fecha_pago) = last_day(mes), monto_pagado, 0)) AS cobro_real,
    sum(if(last_day(fecha_pago) = $cutoff, monto_pagado, 0)) AS cobro_junio
FROM months
LEFT JOIN collections USING (codigo_proforma)
GROUP BY ALL
