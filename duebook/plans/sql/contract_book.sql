-- One row per contract, with its payments by level and three views of its debt.
WITH terms AS (
    SELECT
        codigo_proforma,
        count(*) AS n_filas,
        max(precio_total_venta) AS precio,
        min(fecha_minuta) AS fecha_minuta,
        min(proyecto) AS proyecto,
        min(asesor) AS asesor,
        min(documento_cliente) AS documento_cliente,
        sum(deuda_pendiente) AS reportada
    FROM contract_debt_report
    WHERE codigo_proforma IS NOT NULL
    GROUP BY ALL
),
paid AS (
    SELECT
        codigo_proforma,
        sum(monto_pagado) FILTER (nivel = 'contrato') AS contrato,
        sum(monto_pagado) FILTER (nivel = 'item') AS item,
        sum(monto_pagado) FILTER (nivel = 'incompleto') AS incompleto
    FROM typed_payments
    GROUP BY ALL
)
SELECT
    terms.* EXCLUDE (reportada),
    coalesce(contrato, 0) AS pagado_contrato,
    coalesce(item, 0) AS pagado_item,
    coalesce(incompleto, 0) AS pagado_incompleto,
    greatest(precio - pagado_contrato, 0) AS deuda,
    greatest(precio - pagado_contrato - pagado_item - pagado_incompleto, 0) AS deuda_neta,
    reportada - deuda AS deuda_repetida
FROM terms
LEFT JOIN paid USING (codigo_proforma)
