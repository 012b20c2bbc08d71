-- The contract report as it stood on each of the last seven days.
WITH days AS (
    SELECT $run_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS snapshot_date
),
paid AS (
    SELECT snapshot_date, codigo_proforma,
        sum(monto_pagado) AS suma, count(monto_pagado) AS n, max(fecha_pago) AS ultima
    FROM days
    JOIN loaded_payments ON dia_carga <= snapshot_date AND nivel = 'contrato'
    GROUP BY ALL
)
SELECT
    snapshot_date, codigo_proforma, proyecto, cliente, precio_total_venta,
    coalesce(suma, 0) AS total_pagado,
    coalesce(n, 0) AS n_pagos,
    ultima AS fecha_ultimo_pago,
    greatest(precio_total_venta - total_pagado, 0) AS deuda_pendiente,
    CASE
        WHEN deuda_pendiente > 20000 THEN 'alta'
        WHEN deuda_pendiente > 5000 THEN 'media'
        WHEN deuda_pendiente > 0 THEN 'baja'
        ELSE 'sin_deuda'
    END AS prioridad
FROM days
JOIN sales_base ON fecha_minuta <= snapshot_date
LEFT JOIN paid USING (snapshot_date, codigo_proforma)
