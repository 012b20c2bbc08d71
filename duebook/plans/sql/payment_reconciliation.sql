-- Payments per destination and currency.
SELECT
    CASE
        WHEN (codigo_proforma IN (SELECT codigo_proforma FROM procesos)) IS NOT TRUE
            THEN 'huerfano'
        WHEN (codigo_proforma IN (SELECT codigo_proforma FROM sales_base)) IS NOT TRUE
            THEN 'fuera_de_cartera'
        WHEN nivel <> 'item' THEN nivel
        WHEN EXISTS (
            SELECT 1 FROM item_debt_report AS item
            WHERE item.codigo_proforma = payment.codigo_proforma
                AND item.tipo_item = payment.tipo_item AND item.codigo_item = payment.codigo_item
        ) THEN 'item'
        ELSE 'item_desconocido'
    END AS destino,
    moneda,
    count(*) AS n_filas,
    count(DISTINCT codigo_proforma) AS n_contratos,
    coalesce(sum(monto_pagado), 0) AS monto
FROM typed_payments AS payment
GROUP BY destino, moneda
