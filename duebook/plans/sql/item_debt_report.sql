-- Debt and fraction paid of every item.
SELECT
    * EXCLUDE (venta, pagado_contrato, precio_total_venta),
    greatest(precio_item - total_pagado, 0) AS deuda_item,
    coalesce(total_pagado / nullif(precio_item, 0), 0) AS avance_item_pct
FROM sold_items
