-- Item debt after each sale's contract payments are shared out by price.
WITH shares AS (
    SELECT
        *,
        CASE WHEN tipo_item = 'departamento' OR precio_total_venta = 0 THEN 0
            ELSE (pagado_contrato * 100)::HUGEINT * (precio_item * 100)::HUGEINT
                // (precio_total_venta * 100)::HUGEINT
        END::BIGINT * 0.01 AS parte
    FROM sold_items
),
shared_out AS (
    SELECT
        codigo_proforma, tipo_item, codigo_item, precio_item,
        total_pagado AS pagado_directo,
        parte + if(tipo_item = 'departamento', resto, 0) AS pagado_prorrateado
    FROM (SELECT *, pagado_contrato - sum(parte) OVER (PARTITION BY venta) AS resto FROM shares)
)
SELECT *, greatest(precio_item - pagado_directo - pagado_prorrateado, 0) AS deuda_item
FROM shared_out
