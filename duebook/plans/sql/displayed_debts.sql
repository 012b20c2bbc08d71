-- Every row of the contract report, ranked by debt, with its figures as display text.
WITH divided AS (
    SELECT
        *,
        (abs(total_pagado) * 100000)::HUGEINT AS dividend,
        nullif(abs(precio_total_venta) * 100, 0)::HUGEINT AS divisor,
        dividend // divisor AS quotient,
        coalesce(quotient + (2 * (dividend % divisor) + quotient % 2 > divisor)::INT, 0)::BIGINT
            AS tenths
    FROM contract_debt_report
)
SELECT
    row_number() OVER (
        ORDER BY deuda_pendiente DESC, codigo_proforma, proyecto, cliente, asesor,
            precio_total_venta, tipo_compra
    ) AS puesto,
    codigo_proforma, proyecto, cliente, asesor,
    format('{:,.2f}', deuda_pendiente::DOUBLE) AS deuda,
    format('{:,.2f}', total_pagado::DOUBLE) AS pagado,
    format('{:,.2f}', precio_total_venta::DOUBLE) AS total_venta,
    if(avance_pct < 0 AND tenths > 0, '-', '') || format('{:,}.{}%', tenths // 10, tenths % 10)
        AS avance,
    tipo_compra,
    deuda_pendiente
FROM divided
