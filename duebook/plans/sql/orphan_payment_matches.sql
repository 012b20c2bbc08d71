-- For each payment on an unknown contract, the first rule that finds sales, and what it finds.
WITH orphans AS (
    SELECT * FROM pagos ANTI JOIN procesos USING (codigo_proforma)
),
sides AS (
    SELECT fila_id, codigo_proforma, codigo_unidad, documento_cliente FROM orphans
    UNION ALL
    SELECT NULL, codigo_proforma, codigo_unidad, documento_cliente FROM sales_base
    WHERE codigo_proforma IS NOT NULL
),
clues AS (
    SELECT
        fila_id,
        codigo_proforma,
        unnest([1, 2, 3]) AS orden,
        unnest([
            upper(regexp_replace(codigo_proforma, '[^A-Za-z0-9]', '', 'g')),
            upper(regexp_replace(codigo_unidad, '[^A-Za-z0-9]', '', 'g')),
            ltrim(upper(regexp_replace(documento_cliente, '[^A-Za-z0-9]', '', 'g')), '0')
        ]) AS pista
    FROM sides
),
finds AS (
    SELECT payment.fila_id, orden, list(DISTINCT sale.codigo_proforma) AS contratos
    FROM clues AS payment
    JOIN clues AS sale USING (orden, pista)
    WHERE pista <> '' AND payment.fila_id IS NOT NULL AND sale.fila_id IS NULL
    GROUP BY payment.fila_id, orden
    QUALIFY orden = min(orden) OVER (PARTITION BY payment.fila_id)
)
SELECT
    fila_id, codigo_proforma, monto_pagado,
    coalesce(['codigo', 'unidad', 'documento'][orden], 'ninguna') AS regla,
    coalesce(len(contratos), 0) AS n_candidatos,
    if(n_candidatos = 1, contratos[1], NULL) AS propuesta
FROM orphans
LEFT JOIN finds USING (fila_id)
