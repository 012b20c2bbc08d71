-- Contracts that are new today or whose paid total moved.
WITH paid AS (
    SELECT
        codigo_proforma,
        sum(monto_pagado) FILTER (dia_carga < $run_date) AS ayer,
        sum(monto_pagado) FILTER (dia_carga <= $run_date) AS hoy
    FROM loaded_payments
    WHERE nivel = 'contrato'
    GROUP BY ALL
),
both_days AS (
    SELECT
        codigo_proforma, proyecto, asesor,
        fecha_minuta = $run_date AS nuevo,
        if(nuevo, NULL, coalesce(ayer, 0)) AS pagado_ayer,
        coalesce(hoy, 0) AS pagado_hoy,
        if(nuevo, NULL, greatest(precio - pagado_ayer, 0)) AS deuda_ayer,
        greatest(precio - pagado_hoy, 0) AS deuda_hoy
    FROM contract_book
    LEFT JOIN paid USING (codigo_proforma)
    WHERE fecha_minuta <= $run_date
)
SELECT
    codigo_proforma, proyecto, asesor,
    CASE
        WHEN deuda_hoy > 0 AND (nuevo OR deuda_ayer = 0) THEN 'nuevo_deudor'
        WHEN nuevo THEN 'nuevo_sin_deuda'
        WHEN deuda_ayer > 0 AND deuda_hoy = 0 THEN 'saldado'
        WHEN pagado_hoy > pagado_ayer THEN 'pago_recibido'
        ELSE 'reversion'
    END AS cambio,
    pagado_ayer, pagado_hoy, deuda_ayer, deuda_hoy
FROM both_days
WHERE nuevo OR pagado_ayer <> pagado_hoy
