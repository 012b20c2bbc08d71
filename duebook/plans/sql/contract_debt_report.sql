-- Debt, fraction paid and priority of every sale.
WITH paid AS (
    SELECT codigo_proforma, sum(monto_pagado) AS suma, count(monto_pagado) AS n,
        max(fecha_pago) AS ultima
    FROM typed_payments
    WHERE nivel = 'contrato'
    GROUP BY ALL
)
SELECT
    sales_base.*,
    coalesce(suma, 0) AS total_pagado,
    coalesce(n, 0) AS n_pagos,
    ultima AS fecha_ultimo_pago,
    greatest(precio_total_venta - total_pagado, 0) AS deuda_pendiente,
    coalesce(total_pagado / nullif(precio_total_venta, 0), 0) AS avance_pct,
    CASE
        WHEN deuda_pendiente > 20000 THEN 'alta'
        WHEN deuda_pendiente > 5000 THEN 'media'
        WHEN deuda_pendiente > 0 THEN 'baja'
        ELSE 'sin_deuda'
    END AS prioridad
FROM sales_base
LEFT JOIN paid USING (codigo_proforma)
