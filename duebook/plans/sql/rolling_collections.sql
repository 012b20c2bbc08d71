-- Each project's cash per day, with trailing totals and the contracts that paid in 30 days.
WITH paid AS (
    SELECT proyecto, codigo_proforma, fecha_pago, monto_pagado
    FROM typed_payments
    JOIN contract_book USING (codigo_proforma)
    WHERE monto_pagado IS NOT NULL AND fecha_pago <= $run_date
),
entries AS (
    SELECT *, fecha_pago + edad AS dia FROM (SELECT *, unnest(range(30))::INT AS edad FROM paid)
    UNION ALL BY NAME
    SELECT
        proyecto,
        unnest(generate_series(min(fecha_pago), $run_date, INTERVAL 1 DAY))::DATE AS dia
    FROM paid
    GROUP BY proyecto
)
SELECT
    proyecto, dia,
    sum(if(edad = 0, monto_pagado, 0)) AS cobrado,
    sum(if(edad < 7, monto_pagado, 0)) AS cobrado_7d,
    sum(if(edad < 30, monto_pagado, 0)) AS cobrado_30d,
    count(DISTINCT codigo_proforma) FILTER (monto_pagado > 0) AS contratos_30d
FROM entries
WHERE dia <= $run_date
GROUP BY ALL
