-- The contract report under pseudonyms.
SELECT
    sha256($salt || '|' || coalesce(
        nullif(trim(documento_cliente, $white_space), ''), trim(cliente, $white_space), ''
    ))[:24] AS cliente_anon,
    sha256($salt || '|' || coalesce(codigo_proforma, ''))[:24] AS unidad_anon,
    proyecto, tipo_compra, precio_total_venta, total_pagado, deuda_pendiente, prioridad
FROM contract_debt_report
