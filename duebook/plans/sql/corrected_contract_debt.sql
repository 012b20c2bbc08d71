-- Net debt after repeated entries are taken back and orphan payments are credited.
WITH repeats AS (
    SELECT codigo_proforma, sum(monto_pagado) AS monto FROM duplicate_payments GROUP BY ALL
),
adopted AS (
    SELECT propuesta AS codigo_proforma, sum(monto_pagado) AS monto
    FROM orphan_payment_matches
    ANTI JOIN duplicate_payments USING (fila_id)
    GROUP BY propuesta
)
SELECT
    codigo_proforma, proyecto, deuda_neta,
    coalesce(repeats.monto, 0) AS duplicado,
    coalesce(adopted.monto, 0) AS reasignado,
    greatest(precio - pagado_contrato - pagado_item - pagado_incompleto + duplicado - reasignado, 0)
        AS deuda_corregida
FROM contract_book
LEFT JOIN repeats USING (codigo_proforma)
LEFT JOIN adopted USING (codigo_proforma)
WHERE duplicado <> 0 OR reasignado <> 0
