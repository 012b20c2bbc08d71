-- The share of each month's sales collected by each month of age.
WITH members AS (
    SELECT codigo_proforma, precio, date_trunc('month', fecha_minuta)::DATE AS cohorte
    FROM contract_book
),
ages AS (
    SELECT cohorte, unnest(generate_series(0, date_diff('month', cohorte, $run_date))) AS edad,
        count(*) AS n_contratos, sum(precio) AS precio_total
    FROM members
    GROUP BY cohorte
),
paid AS (
    SELECT cohorte, greatest(date_diff('month', cohorte, fecha_pago), 0) AS edad,
        sum(monto_pagado) AS monto
    FROM members
    JOIN typed_payments USING (codigo_proforma)
    WHERE fecha_pago <= $run_date
    GROUP BY ALL
)
SELECT
    ages.*,
    coalesce(monto, 0) AS cobrado,
    sum(coalesce(monto, 0)) OVER (PARTITION BY cohorte ORDER BY edad) AS acumulado,
    coalesce(acumulado / nullif(precio_total, 0), 0) AS recuperacion
FROM ages
LEFT JOIN paid USING (cohorte, edad)
