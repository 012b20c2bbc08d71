-- The payment sheet cleaned and classified, with each row's first defect.
WITH stripped AS (
    SELECT
        fila_id,
        codigo_proforma,
        monto_pagado,
        cargado_en,
        nullif(trim(
            COLUMNS('^(documento_cliente|.*_item|fecha_pago|moneda|metodo_pago|referencia)'),
            $white_space
        ), '') AS '\0'
    FROM pagos
),
typed AS (
    SELECT
        fila_id,
        codigo_proforma,
        documento_cliente,
        ['item', 'incompleto', 'contrato'][
            1 + (tipo_item IS NULL)::INT + (codigo_item IS NULL)::INT
        ] AS nivel,
        lower(tipo_item) AS tipo_item,
        codigo_item,
        stated_dates.fecha AS fecha_pago,
        monto_pagado,
        upper(moneda) AS moneda,
        lower(metodo_pago) AS metodo_pago,
        nullif(upper(referencia), 'S/N') AS referencia,
        cargado_en
    FROM stripped
    LEFT JOIN stated_dates ON stated_dates.texto = stripped.fecha_pago
)
SELECT
    *,
    CASE
        WHEN coalesce(trim(codigo_proforma, $white_space), '') = '' THEN 'sin_proforma'
        WHEN monto_pagado IS NULL THEN 'sin_monto'
        WHEN nivel = 'incompleto' THEN 'incompleto'
        WHEN fecha_pago IS NULL THEN 'sin_fecha'
    END AS defecto
FROM typed
