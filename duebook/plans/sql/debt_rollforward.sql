-- Each project's debt by month, from every contract's balance in every month.
WITH contract_months AS (
    SELECT
        codigo_proforma, proyecto, precio,
        date_trunc('month', fecha_minuta)::DATE AS entrada,
        unnest(generate_series(entrada, $run_date, INTERVAL 1 MONTH))::DATE AS mes
    FROM contract_book
),
balances AS (
    SELECT contract_months.*, coalesce(sum(monto_pagado), 0) AS pagado
    FROM contract_months
    LEFT JOIN loaded_payments AS payment
        ON payment.codigo_proforma = contract_months.codigo_proforma
        AND nivel = 'contrato' AND dia_carga <= last_day(mes)
    GROUP BY ALL
),
so_far AS (
    SELECT proyecto, mes, sum(precio) AS vendido, sum(pagado) AS pagado,
        sum(greatest(precio - pagado, 0)) AS deuda, sum(greatest(pagado - precio, 0)) AS exceso
    FROM balances
    GROUP BY ALL
)
SELECT
    proyecto, mes,
    lag(deuda, 1, 0) OVER months AS deuda_inicial,
    vendido - lag(vendido, 1, 0) OVER months AS ventas_nuevas,
    pagado - lag(pagado, 1, 0) OVER months AS cobrado,
    exceso - lag(exceso, 1, 0) OVER months AS sobrepago,
    deuda AS deuda_final
FROM so_far
WINDOW months AS (PARTITION BY proyecto ORDER BY mes)
