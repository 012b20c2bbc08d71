-- The one to three items of each row of the contract report, with the payments tagged for them.
WITH items AS (
    SELECT
        * RENAME (total_pagado AS pagado_contrato),
        unnest(['departamento', 'estacionamiento', 'deposito']) AS tipo_item,
        unnest([codigo_unidad, codigo_estacionamiento_proforma, codigo_deposito_proforma])
            AS codigo_item,
        unnest([precio_venta_depa_soles, precio_estacionamiento_proforma, precio_deposito_proforma])
            AS precio
    FROM (SELECT *, row_number() OVER () AS venta FROM contract_debt_report)
),
paid AS (
    SELECT codigo_proforma, tipo_item, codigo_item,
        sum(monto_pagado) AS suma, count(monto_pagado) AS n, max(fecha_pago) AS ultima
    FROM typed_payments
    WHERE nivel = 'item'
    GROUP BY ALL
)
SELECT
    venta, pagado_contrato, precio_total_venta,
    codigo_proforma, tipo_item, codigo_item, coalesce(precio, 0) AS precio_item,
    cliente, proyecto, asesor,
    coalesce(suma, 0) AS total_pagado, coalesce(n, 0) AS n_pagos, ultima AS fecha_ultimo_pago
FROM items
LEFT JOIN paid USING (codigo_proforma, tipo_item, codigo_item)
WHERE tipo_item = 'departamento' OR trim(codigo_item, $white_space) <> ''
